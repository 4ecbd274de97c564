"""URL filter: a hand-kept list decides what it covers, mined rules decide the rest.

URLs that the list decides serve as examples. Read as baskets of tokens, they show by
frequent-pattern growth which combinations go with a verdict; combinations with enough
support and confidence become rules. Each rule stands in an index under its rarest
token, so a URL meets only rules that it may fulfil.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.sqltext import text
from tableprep.llm.shared import written

ALLOW, BLOCK = "allow", "block"
#: Share of the examples that hold a rule's tokens with its verdict, and share of those with the tokens that have the verdict.
SUPPORT, CONFIDENCE = 0.01, 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
REST = "if(instr(url, '://') > 0, substr(url, instr(url, '://') + 3), '')"
HOST = f"coalesce(translate(regexp_extract({REST}, '^[^/?#]*', 0), '{UPPER}', '{LOWER}'), '')"
LOCATION = f"coalesce(regexp_extract({REST}, '^[^/?#]*([^?#]*)', 1), '')"
#: Parts of the host, words of the path and names of parameters. Numbers tell pages apart, not kinds of pages.
TOKENS = f"""array_distinct(concat(
    transform(filter(split(host, '[.]'), x -> x != ''), x -> concat('host ', x)),
    transform(filter(split(path, '[/._~+-]+'), x -> x rlike '[^0-9]'), x -> concat('path ', lower(x))),
    transform(filter(split(coalesce(regexp_extract({REST}, '^[^?#]*[?]([^#]*)', 1), ''), '&'), x -> x != ''),
              x -> concat('query ', lower(substring_index(x, '=', 1))))))"""
RULE = "rule array<string>, verdict string, support double, confidence double, token string"


def listed(rules: Sequence[tuple[str, str]]) -> str:
    """SQL for the longest of ``rules`` (verdict, rule) that fits host and path, as a struct of length, rule and verdict.

    A rule is a host, which stands for its subdomains too, and the beginning of a path: ``example.com/en/``.
    """
    rows = [f"struct({len(rule)} as length, {text(rule)} as rule, {text(verdict)} as verdict)" for verdict, rule in rules]
    fits = "endswith(concat('.', host), concat('.', substring_index(r.rule, '/', 1))) and startswith(path, substr(r.rule, instr(r.rule, '/')))"
    return f"array_max(filter(array({', '.join(rows)}), r -> {fits}))" if rows else "cast(null as struct<length: int, rule: string, verdict: string>)"


def mined_rules(examples: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """The token combinations that go with a verdict, from ``examples`` (tokens, verdict).

    Returns rule (its tokens), verdict, support, confidence and token (the rarest of
    the rule, under which it is found). No examples: no rules.
    """
    spark = examples.sparkSession
    baskets = written(examples.selectExpr("array_append(tokens, verdict) as items"), "url-baskets")
    if baskets.isEmpty():
        return spark.createDataFrame([], RULE)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0].isin(ALLOW, BLOCK))
    found = written(found.selectExpr("antecedent as rule", "consequent[0] as verdict", "support", "confidence"), "url-rules")
    counts = model.freqItemsets.where("size(items) = 1").selectExpr("items[0] as token", "freq")
    rarest = found.select("rule", F.explode("rule").alias("token")).distinct().join(counts, "token")
    return found.join(rarest.groupBy("rule").agg(F.min_by("token", F.struct("freq", "token")).alias("token")), "rule")


def judged(pages: DataFrame, rules: Sequence[tuple[str, str]], support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Add to ``pages`` (url) the host, the path and whether to allow or block the page.

    The longest of ``rules`` that fits decides (rule). Where none fits, the most
    confident mined rule decides that the URL fulfils (because, its tokens; more
    tokens win a tie, then block wins). URLs that fulfil none are allowed.

    Null URLs and those without ``://`` have an empty host and path and are allowed.
    Repeated rows are judged alike and all kept, and the other columns stay as they are.
    Columns named host, path, rule, because or verdict are replaced.
    """
    known = pages.drop("host", "path", "rule", "because", "verdict").withColumns({"host": F.expr(HOST), "path": F.expr(LOCATION)})
    known = known.withColumns({"__listed": F.expr(listed(rules)), "__tokens": F.expr(f"coalesce({TOKENS}, array())")})
    examples = known.where("__listed is not null and size(__tokens) > 0").selectExpr("__tokens as tokens", "__listed.verdict as verdict")
    index = written(mined_rules(examples, support, confidence), "url-index")
    # A token of a rule occurs in one of a hundred examples, so there are few. What they leave of the URLs repeats a lot.
    names = sorted(row.token for row in index.select(F.explode("rule").alias("token")).distinct().collect())
    kind = F.expr(f"array_sort(array_intersect(__tokens, array({', '.join(map(text, names))})))") if names else F.expr("slice(__tokens, 1, 0)")
    known = known.withColumn("__kind", kind).drop("__tokens")
    kinds = known.where("__listed is null").select("__kind").distinct()
    met = kinds.select("__kind", F.explode("__kind").alias("token")).join(index, "token").where("size(array_except(rule, __kind)) = 0")
    best = F.max_by(F.struct("rule", "verdict"), F.struct("confidence", F.size("rule"), "verdict", "rule"))
    decided = met.groupBy("__kind").agg(best.alias("__mined"))
    mined = "if(__listed is null, __mined, null)"
    return known.join(decided, "__kind", "left").selectExpr(
        *(f"`{name}`" for name in known.columns if not name.startswith("__")), "__listed.rule as rule", f"{mined}.rule as because",
        f"coalesce(__listed.verdict, __mined.verdict, '{ALLOW}') as verdict",
    )
