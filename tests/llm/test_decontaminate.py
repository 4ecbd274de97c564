"""Benchmark search against a plain comparison of word windows."""

import hashlib
import random
import re

import pytest

from tableprep.llm import decontaminate
from tableprep.llm.decontaminate import contamination, without_benchmarks


def plain(docs, items, window):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for name, text in items:
        w = split(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + window]), set()).add(str(name) if name is not None else "")
    out = []
    for doc, text in docs:
        w, hit, names = split(text), set(), set()
        for length in {len(x) for x in windows}:
            for i in range(len(w) - length + 1):
                if tuple(w[i : i + length]) in windows:
                    hit |= set(range(i, i + length))
                    names |= windows[tuple(w[i : i + length])]
        out.append((doc, len(w), len(hit), sorted(names), bool(hit)))
    return out


def made_up_rows():
    """Invented items and texts that quote them whole, cut short, across borders and in other case."""
    rng = random.Random(3)
    vocabulary = ["a", "an", "the", "ñu", "öl", "x1", "word", "longerword", "ß", "io"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 9, 10, 11, 40])))) for i in range(25)]
    items += [(3, items[4][1]), (None, "only this one"), (90, ""), (91, None), (92, "Zebra"), (93, "--- !!")]
    docs = ["", None, "zebra", "a zebra's", "ZEBRA-crossing", "only this", "one", "!?", "word " * 3000]
    for _ in range(60):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(30)))]
        quoted = (rng.choice(items)[1] or "").split(" ")
        cut = rng.randrange(len(quoted))
        parts.append(rng.choice([" ", ", ", "\n"]).join(quoted[cut // 2 :]).upper().replace("SS", "ß"))
        docs.append(". ".join(parts))
    return [(i, text) for i, text in enumerate(docs)], items


@pytest.mark.parametrize("block", [2_000_000, 200])
def test_hits_match_plain_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "ITEM_CHARS", block)
    docs, items = made_up_rows()
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(map(tuple, got.collect())) == plain(docs, items, 10)


def test_contaminated_rows_go(spark):
    docs = spark.createDataFrame([(1, "one two three four", 5), (1, "one two", 6), (None, None, 7)], "doc_id long, text string, item_id long")
    items = spark.createDataFrame([(1, "Two, three")], "item_id long, text string")
    assert sorted(r.item_id for r in without_benchmarks(docs, items).collect()) == [6, 7]
    assert without_benchmarks(docs, items.limit(0)).count() == 3
    assert hashlib.sha256(b"").hexdigest() == contamination(docs, items.limit(0)).selectExpr("sha2(array_join(items, ','), 256)").first()[0]
