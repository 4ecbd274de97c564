"""Repeated passages are found wherever they stand; other text is left alone."""

import random

import pyarrow as pa

from tableprep.llm.chunk_dedup import chunks, repeated_passages, runs, without_repeats


def made_up_text(rng, words):
    return " ".join("".join(rng.choices("abdeiklmnorstuvé", k=rng.randrange(2, 9))) for _ in range(words))


def test_chunks_cover_texts_and_resist_insertions():
    rng = random.Random(1)
    text = made_up_text(rng, 3000)
    rows = [text, None, "", "x" + text[:5000] + "inserted" + text[5000:], "é" * 400]
    row, begin, end, digest = chunks(pa.array(rows))
    for i, value in enumerate(rows):
        mine = row == i
        assert b"".join((value or "").encode()[a:b] for a, b in zip(begin[mine], end[mine])) == (value or "").encode()
    first, second = set(digest[row == 0]), set(digest[row == 3])
    assert len(first - second) <= 6


def test_planted_passages(spark):
    rng = random.Random(2)
    passages = [made_up_text(rng, 51) for _ in range(30)]
    rows = [(i, f"{made_up_text(rng, rng.randrange(80))} {passages[i % 30]} {made_up_text(rng, rng.randrange(80))}") for i in range(90)]
    clean = [(100 + i, made_up_text(rng, 200) + " Released under the MIT License.") for i in range(40)]
    odd = [(200, None), (201, ""), (None, rows[0][1]), (202, passages[0] * 2)]
    docs = spark.createDataFrame([(*r, 1) for r in rows + clean + odd], "doc_id long, text string, copy int").repartition(4)
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert found.keys() == {i for i, _ in rows} | {202}
    assert all({p.first_doc_id for p in found[i].passages} == {i % 30} for i in range(90))
    got = {r.doc_id: r.text for r in without_repeats(docs).where("doc_id is not null").collect()}
    assert all(got[i] == text for i, text in [*rows[:30], *clean, *odd[:2]])
    for i, text in rows[30:]:
        cut = len(text) - len(got[i])
        assert 64 <= len(text.encode()) - len(got[i].encode()) <= len(passages[i % 30].encode()) + 2 and cut > 0
    assert repeated_passages(docs.limit(0)).count() == 0


def test_short_passages_are_all_found(spark):
    rng = random.Random(4)
    passages = [made_up_text(rng, 51) for _ in range(3000)]
    rows = [(i, f"{made_up_text(rng, 20)} {passages[i % 3000]} {made_up_text(rng, 20)}") for i in range(6000)]
    assert repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 6000


def test_no_text_is_lost_and_chance_neighbours_are_no_passage(spark):
    rng = random.Random(5)
    a, b, c = (made_up_text(rng, 60) for _ in range(3))
    apart = [made_up_text(rng, 60) for _ in range(6)]
    # The middle one shares one half with each of the others, and the halves touch.
    rows = [(1, f"{apart[0]} {a}"), (2, f"{apart[1]} {b} {c} {apart[2]}"), (3, f"{apart[3]} {a} {b} {apart[4]}"), (4, f"{c} {apart[5]}")]
    left = {r.doc_id: r.text for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for passage in (a, b, c, *apart):
        inner = passage[130:-130]
        assert inner and sum(inner in text for text in left.values()) == 1
    assert left[1] == rows[0][1] and left[2] == rows[1][1]
    same = spark.createDataFrame([(i, a) for i in (3, 1, 2)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeats(same).collect()} == {1: a, 2: "", 3: ""}


def test_runs_match_whole():
    rng = random.Random(6)
    # Common bits of text, made up, that touch in other orders elsewhere.
    bits = [made_up_text(rng, 8)[:40] for _ in range(4)]
    row, begin, end, digest = runs(*chunks(pa.array(["".join(bits) * 3, None, "", "".join(bits[::-1]) * 3])))
    assert (end - begin >= 64).all() and not set(digest[row == 0]) & set(digest[row == 3])
