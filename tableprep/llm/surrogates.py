"""Surrogates for private data: every detected entity is replaced by another of its kind.

All of it is one native expression per text. An entity's letters and digits are
permuted under a secret key in rounds that can be undone: one half of the
characters is shifted by a digest of the other half. Two entities therefore never
share a surrogate, one entity has the same surrogate in every document and layout,
and no table of all entities has to be joined to the texts.

Characters move within their own class (digits; vowels and consonants of Latin and
Cyrillic), so layout, case and script stay. Titles and the last letter of a given
name stay too, and with them the gender. Addresses stay valid, card numbers keep
their check sum.

Before texts are rewritten, the surrogates of the whole corpus are compared with its
real surnames, numbers and addresses in their plain form. The few that would name
somebody else, or stay as they are, are permuted again until none does, wherever they
occur; only these are joined to their texts.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.shared import table, written

TITLES = {
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Госпожа"],
    "male": ["Mr", "Herr", "Monsieur", "Señor", "Господин"],
}
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
NAME = r"\p{Lu}[\p{L}'-]*+"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}",
    "ip": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\d|\.\d)",
    "secret": r"(?<=password=)[^\s\"']++|(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])|(?<![A-Za-z0-9])[0-9a-f]{32,64}(?![A-Za-z0-9])",
    "card": r"(?<![\d-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?![\d-])".replace(r"([ -]?)", "[ -]?").replace(r"\1", "[ -]?"),
    "phone": r"(?<![\d.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{3,4}(?!\d)|(?<![\d.])\+\d{8,15}(?!\d)|(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": rf"(?<!\p{{L}})(?:{'|'.join(sum(TITLES.values(), []))})\.? {NAME}(?: {NAME})?",
}
ANY = "|".join(PATTERNS.values())
#: What a text must hold to be worth a closer look.
HINT = rf"[0-9@]|password=|(?:{'|'.join(sum(TITLES.values(), []))})\.? \p{{Lu}}"
HEX = ["0123456789", "abcdef"]
CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àâäáéèêëíîïóôöúûü", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"]
ROUNDS = 4
#: Turns after which short names grow, as all others of their length may be taken.
TRIES = 3
SIGN = r"[^\\p{L}\\p{N}]"


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(name: str, value: str, body: str) -> str:
    """SQL that computes ``value`` once and names it in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def shifted(classes: list[str]) -> str:
    """SQL for the character ``c`` moved by ``k`` places within its class."""
    cases = " ".join(f"when instr('{x}', c) > 0 then substr('{x}', 1 + (instr('{x}', c) - 1 + k) % {len(x)}, 1)" for x in classes)
    return f"case when c = '' then c {cases} else c end"


def digest(turn: str, text: str) -> str:
    """SQL for a keyed digest; the secret is the column __key, so that no plan shows it."""
    return f"sha2(concat(__key, '/', {turn}, '/', {text}), 256)"


def permuted(core: str) -> str:
    """SQL that permutes the plain form ``core`` under the key, each character within its class.

    An IPv4 address is the one plain form with dots: there two halves of 16 bits shift each other.
    """
    step = let("k", "int(conv(substr(d, 1 + 4 * (i div 2 % 16), 4), 16, 10))", f"if(x, {shifted(HEX)}, {shifted(CLASSES)})")
    half = "array_join(filter(split(s, ''), (c, i) -> i % 2 != t % 2), '')"
    moved = let("d", digest("t", half), f"array_join(transform(split(s, ''), (c, i) -> if(i % 2 = t % 2, {step}, c)), '')")
    letters = let("x", "o rlike '^[0-9a-f]{18,}$'", f"aggregate(sequence(0, {ROUNDS - 1}), o, (s, t) -> {moved})")
    shift = f"int(conv(substr({digest('t', 'string(h[1])')}, 1, 4), 16, 10))"
    pair = "array(int(q[0]) * 256 + int(q[1]), int(q[2]) * 256 + int(q[3]))"
    mixed = f"aggregate(sequence(0, {ROUNDS - 1}), {pair}, (h, t) -> array(h[1], (h[0] + {shift}) % 65536))"
    address = let("q", "split(o, '[.]')", let("h", mixed, "concat_ws('.', h[0] div 256, h[0] % 256, h[1] div 256, h[1] % 256)"))
    return let("o", core, f"if(o rlike '^[0-9]+[.]', {address}, {letters})")


def parts() -> str:
    """SQL for the parts of the entity ``m``: their text, and whether they stay (keep), move (move) or must also be nobody else's (name)."""
    whole = {kind: f"m rlike {quoted(f'^(?:{pattern.replace("(?<=password=)", "")})$')}" for kind, pattern in PATTERNS.items()}

    def part(text: str, use: str) -> str:
        return f"struct({text} as text, '{use}' as use)"

    def ends(pattern: str, first: str, second: str) -> str:
        """A piece at one end of m by itself, and the rest."""
        piece = f"regexp_extract(m, '{pattern}', 0)"
        rest = f"left(m, length(m) - length({piece}))" if pattern.endswith("$") else f"substr(m, length({piece}) + 1)"
        return f"array({part(rest, first)}, {part(piece, second)})" if pattern.endswith("$") else f"array({part(piece, first)}, {part(rest, second)})"

    title = r"regexp_extract(m, '^\\S+ ', 0)"
    given = f"array({part(title, 'keep')}, {part('left(n[0], length(n[0]) - 1)', 'move')}, {part("concat(right(n[0], 1), ' ')", 'keep')}, {part('n[1]', 'name')})"
    names = let("n", f"split(substr(m, length({title}) + 1), ' ')", f"if(size(n) = 1, array({part(title, 'keep')}, {part('n[0]', 'name')}), {given})")
    return f"""case
        when {whole['email']} then {ends('[.][A-Za-z]+$', 'name', 'keep')}
        when {whole['ip']} or (m rlike '^[0-9a-f]+$' and length(m) >= 18) then array({part('m', 'name')})
        when m like 'AKIA%' then {ends('^AKIA', 'keep', 'name')}
        when {whole['card']} then array({part('left(m, 1)', 'keep')}, {part('substr(m, 2, length(m) - 2)', 'name')}, {part("''", 'check')})
        when {whole['phone']} then {ends('^[+][0-9]{1,3}(?=[ .(-])', 'keep', 'name')}
        when {whole['name']} then {names}
        else array({part('m', 'name')}) end"""


#: The plain form of a part: its letters and digits in lower case; addresses keep their dots, and signs alone stay.
PLAIN = f"case when p.text rlike {quoted(f'^{PATTERNS["ip"]}$')} or not p.text rlike '[\\\\p{{L}}\\\\p{{N}}]' then p.text else lower(regexp_replace(p.text, '{SIGN}', '')) end"


def refilled(value: str) -> str:
    """SQL that puts the characters of ``value`` into the layout and case of the part ``p``; what is left over follows."""
    char = f"substr(r, length(regexp_replace(substr(p.text, 1, i + 1), '{SIGN}', '')), 1)"
    case = f"if(c rlike '{SIGN}' or c = '', c, if(c != lower(c), upper({char}), {char}))"
    rest = f"substr(r, 1 + length(regexp_replace(p.text, '{SIGN}', '')))"
    layout = f"concat(array_join(transform(split(p.text, ''), (c, i) -> {case}), ''), if(p.text = upper(p.text), upper({rest}), {rest}))"
    return let("r", value, f"if(r like '%.%' or not p.text rlike '[\\\\p{{L}}\\\\p{{N}}]', r, {layout})")


def surrogate(others: str = "cast(null as map<string, string>)") -> str:
    """SQL for the surrogate of the entity ``m``; the map ``others`` has the plain forms that need another one."""
    moved = refilled(f"coalesce({others}[{PLAIN}], {permuted(PLAIN)})")
    double = "if((length(b) - i) % 2 = 0, if(int(c) > 4, 2 * int(c) - 9, 2 * int(c)), int(c))"

    def total(text: str) -> str:
        digits = f"regexp_replace({text}, '[^0-9]', '')"
        return let("b", digits, f"aggregate(transform(split(b, ''), (c, i) -> {double}), 0, (u, v) -> u + v)")

    # The last digit of a card number is set so that its check sum stays.
    made = f"array_join(transform(e, p -> if(p.use in ('keep', 'check'), p.text, {moved})), '')"
    checked = f"if(element_at(e, -1).use = 'check', concat(w, string(pmod({total('m')} - {total("concat(w, '0')")}, 10))), w)"
    return let("e", parts(), let("w", made, checked))


ENTITIES = f"if(text rlike {quoted(HINT)}, regexp_extract_all(text, {quoted(ANY)}, 0), array())"


def with_key(rows: DataFrame, key: str) -> DataFrame:
    """Add the secret as a column, from a table of one row."""
    return rows.crossJoin(F.broadcast(rows.sparkSession.createDataFrame([(key,)], "__key string")))


def plain_forms(docs: DataFrame) -> DataFrame:
    """The surnames, numbers and addresses of each text in plain form: id, m."""
    found = docs.selectExpr("md5(text) as id", f"explode({ENTITIES}) as m").distinct()
    return found.select("id", F.explode(F.expr(parts())).alias("p")).where("p.use = 'name'").selectExpr("id", f"{PLAIN} as m").distinct()


def renamed(forms: DataFrame, key: str, value: str = "m") -> DataFrame:
    """The plain forms m and their surrogates s under ``key``."""
    return with_key(forms.select("m").distinct(), key).selectExpr("m", f"{permuted(value)} as s")


def clashing(tried: DataFrame, taken: DataFrame) -> DataFrame:
    """The forms m of ``tried`` (m, s) whose surrogate is in ``taken`` (s), or is that of a smaller m too."""
    first = tried.groupBy("s").agg(F.min("m").alias("first"))
    found = tried.join(first, "s").join(taken.distinct().withColumn("hit", F.lit(True)), "s", "left")
    return found.where("hit or m != first").select("m")


def varied(turn: int) -> str:
    """SQL for the plain form ``m`` with letters that the permutation can move, and longer in late turns."""
    fixed = f"(?!(?iu:[{''.join(CLASSES)}]))[\\\\p{{L}}\\\\p{{N}}]"
    letters = f"if(m rlike '[\\\\p{{L}}\\\\p{{N}}]', regexp_replace(m, '{fixed}', 'b'), repeat('b', length(m)))"
    return f"if(m rlike '^[0-9.]+$', m, concat({letters}, {quoted('ba' * max(0, turn - TRIES))}))"


def mended(forms: DataFrame, key: str) -> DataFrame:
    """Other surrogates, s, for the plain forms m that need one: no real value, and nobody else's."""
    found = written(renamed(forms, f"{key}#0"), "surrogates")
    left, taken = written(clashing(found, found.selectExpr("m as s")), "clashes"), found.selectExpr("inline(array(struct(m as s), struct(s)))")
    done, turn = found.limit(0), 0
    while not left.isEmpty():
        turn += 1
        tried = written(renamed(left, f"{key}#{turn}", varied(turn)), "surrogates")
        left = written(clashing(tried, taken), "clashes")
        good = tried.join(left, "m", "left_anti")
        done, taken = done.unionByName(good), taken.unionByName(good.select("s"))
    return written(done, "surrogates")


def with_surrogates(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with every private entity in ``text`` replaced.

    Entities are e-mail and IPv4 addresses, telephone, identity and card numbers,
    passwords and access keys, and names after a title. Other text, null and
    empty texts, and all other columns stay as they are. Without a ``key`` a secret
    one is drawn, and no other run gives the same surrogates.
    """
    key, columns = key or secrets.token_hex(16), docs.columns
    forms = written(plain_forms(docs), "private-data")
    others = mended(forms, key)
    made = surrogate()
    if not others.isEmpty():
        held = forms.join(others, "m").groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("m", "s"))).alias("__others"))
        docs = docs.join(held.withColumnRenamed("id", "__id"), F.md5("text") == F.col("__id"), "left")
        made = surrogate("__others")
    replaced = f"transform({ENTITIES}, m -> {made})"
    joined = let("y", replaced, f"if(size(y) = 0, text, array_join(transform(split(text, {quoted(ANY)}, -1), (z, j) -> concat(z, coalesce(get(y, j), ''))), ''))")
    rows = with_key(docs, f"{key}#0").withColumn("text", F.expr(f"if(text rlike {quoted(HINT)}, {joined}, text)"))
    return rows.select(*[F.col(f"`{c}`") for c in columns])


def private_data_replaced(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """All documents, private data replaced; the key comes from SURROGATE_KEY unless given."""
    return with_surrogates(table(spark, root, "documents"), key or os.environ.get("SURROGATE_KEY"))
