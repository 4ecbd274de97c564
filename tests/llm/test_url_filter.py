"""URL verdicts against a plain search of all token combinations."""

import random
from itertools import combinations

from tableprep.llm.url_filter import judged, mined_rules

RULES = [("block", "bad.org/"), ("allow", "bad.org/good/"), ("block", "shop.net/"), ("allow", "news.net/"), ("allow", "org/")]


def made_up_urls():
    """Invented addresses: shops of one kind are listed as bad, news as good, others are left to judge."""
    urls = [f"http://a{i}.shop.net/buy/item-{i}?ref=x" for i in range(30)]
    urls += [f"HTTPS://News.NET/world/{i}.html" for i in range(30)]
    urls += [f"http://other.info/buy/item-{i}" for i in range(3)] + ["http://other.info/world/7.html", "http://other.info/"]
    urls += ["http://sub.bad.org/x", "http://bad.org/good/1", "http://notbad.org/x", "http://bad.org", "http://bad.org?q=/good/", "http://bad.org#://a/"]
    return urls + [None, "", "no address", "://", "http://", "http://x.info/" + "long/" * 20_000, urls[0]]


def test_verdicts(spark):
    rows = [(i, url, "kept") for i, url in enumerate(made_up_urls())]
    got = {r.page_id: r for r in judged(spark.createDataFrame(rows, "page_id long, url string, rule string").repartition(3), RULES).collect()}
    assert len(got) == len(rows)
    by_url = {url: got[i] for i, url, _ in rows}
    assert {by_url[f"http://a{i}.shop.net/buy/item-{i}?ref=x"].rule for i in range(30)} == {"shop.net/"}
    news = by_url["HTTPS://News.NET/world/3.html"]
    assert (news.host, news.path, news.rule, news.because) == ("news.net", "/world/3.html", "news.net/", None)
    assert {by_url[f"http://other.info/buy/item-{i}"].verdict for i in range(3)} == {"block"}
    assert by_url["http://other.info/buy/item-1"].because and by_url["http://other.info/buy/item-1"].rule is None
    assert by_url["http://other.info/world/7.html"].verdict == "allow" and by_url["http://other.info/world/7.html"].because
    assert by_url["http://other.info/"].verdict == "allow" and by_url["http://other.info/"].because is None
    assert [(by_url[u].rule, by_url[u].verdict) for u in ("http://sub.bad.org/x", "http://bad.org/good/1", "http://notbad.org/x")] == [("bad.org/", "block"), ("bad.org/good/", "allow"), ("org/", "allow")]
    assert [(by_url[u].host, by_url[u].path, by_url[u].rule) for u in ("http://bad.org", "http://bad.org?q=/good/", "http://bad.org#://a/")] == [("bad.org", "", None)] * 3
    assert {(by_url[u].host, by_url[u].path, by_url[u].verdict) for u in (None, "", "no address", "://", "http://")} == {("", "", "allow")}


def test_mined_rules_match_all_combinations(spark):
    rng = random.Random(2)
    examples = [(rng.sample("abcdef", rng.randrange(1, 5)), rng.choice(["allow", "block", "block"])) for _ in range(60)]
    plain = {}
    for tokens in {c for basket, _ in examples for n in range(1, len(basket) + 1) for c in combinations(sorted(basket), n)}:
        fitting = [verdict for basket, verdict in examples if set(tokens) <= set(basket)]
        for verdict in set(fitting):
            share = fitting.count(verdict) / len(fitting)
            if fitting.count(verdict) >= 0.05 * len(examples) and share >= 0.7:
                plain[tokens, verdict] = round(share, 9)
    count = {token: sum(token in basket for basket, _ in examples) for token in "abcdef"}
    got = mined_rules(spark.createDataFrame(examples, "tokens array<string>, verdict string"), 0.05, 0.7).collect()
    assert {(tuple(sorted(r.rule)), r.verdict): round(r.confidence, 9) for r in got} == plain and plain
    assert all(r.token == min(r.rule, key=lambda token: (count[token], token)) for r in got)
