"""Text quality from weak labels.

Simple heuristics each vote good, bad or nothing on a text. How often each is right
is unknown; expectation-maximisation estimates it from how they agree over the
whole corpus. The estimates turn every pattern of votes into a probability, and
these train a linear scorer on hashed words and word shapes, which then judges all
texts, also those on which the heuristics are silent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.shared import mixed, slices, spans, table, utf8, word_bytes, words

WORD = word_bytes([0x20, *range(0x09, 0x0E)])
SLOTS = 1 << 15
#: Texts that train the scorer at most; votes are counted over all texts.
TRAINED_ON = 20_000
#: The heuristics call few good texts bad, and each knows a kind of bad text that is not rare.
WRONG, RIGHT = 0.002, 0.2
#: Word bytes as letters (1), capitals (2), digits (3) and signs (4).
KIND = np.select([np.isin(np.arange(256), np.r_[97:123, 128:256]), np.isin(np.arange(256), np.r_[65:91]), np.isin(np.arange(256), np.r_[48:58])], [1, 2, 3], 4)
#: For each heuristic the value from which a text looks bad, and up to which it looks good.
HEURISTICS = {
    "signs": (0.08, 0.04),  # share of signs other than . and ,
    "capitals": (0.3, 0.15),  # share of capitals among letters
    "same_words": (0.3, 0.15),  # share of words that equal one of the three before
    "stutter": (0.15, 0.05),  # share of words that equal the one before
    "lone_signs": (0.1, 0.01),  # share of words without letter or digit
    "signs_in_row": (0.1, 0.02),  # share of words that end in two signs or more
    "digits": (0.25, 0.1),  # share of digits
}


def measured(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The heuristics' values, a row for each text (NaN without words), and the number of words."""
    data, starts = utf8(column)
    size = len(column)
    _, begin, end, row = spans(data, starts, WORD)
    count = np.bincount(row, minlength=size)
    if not len(begin):
        return np.full((size, len(HEURISTICS)), np.nan), count
    kind = KIND[data]
    inside = WORD[data] != 0
    where = np.repeat(np.arange(size), np.diff(starts))
    by = [np.bincount(where[inside & (kind == k)], minlength=size) for k in (1, 2, 3, 4)]
    plain = np.bincount(where[(data == 44) | (data == 46)], minlength=size)
    lone = np.add.reduceat((inside & (kind != 4)).astype(np.int64), begin) == 0
    ending = (kind[end - 1] == 4) & (kind[np.maximum(end - 2, 0)] == 4) & (end - begin > 2)
    hashed = words(data, starts, WORD)[1]
    again, stutter = np.zeros(len(hashed), bool), np.zeros(len(hashed), bool)
    for step in (1, 2, 3):
        again[step:] |= (hashed[step:] == hashed[:-step]) & (row[step:] == row[:-step])
        if step == 1:
            stutter |= again
    total = np.maximum(sum(by), 1)
    again, stutter, lone, ending = (np.bincount(row[flags], minlength=size) / np.maximum(count, 1) for flags in (again, stutter, lone, ending))
    values = np.column_stack([(by[3] - plain) / total, by[1] / np.maximum(by[0] + by[1], 1), again, stutter, lone, ending, by[2] / total])
    return np.where(count[:, None] > 0, values, np.nan), count


def votes(values: np.ndarray) -> np.ndarray:
    """1 for good, -1 for bad, 0 for no opinion."""
    bad, good = np.array(list(HEURISTICS.values())).T
    return (values <= good).astype(np.int8) - (values >= bad).astype(np.int8)


def _voted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        found = votes(measured(part.column("text"))[0]) + 1
        pattern, n = np.unique(found @ 3 ** np.arange(found.shape[1]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pattern, pa.int32()), pa.array(n, pa.int64())], ["pattern", "n"])


def accuracies(patterns: np.ndarray, n: np.ndarray, wrong: float = 1.0, right: float = 0.0, turns: int = 200) -> np.ndarray:
    """The probability of a good text for each pattern of votes (a row each), seen ``n`` times.

    Heuristics are taken as independent given the quality; the start trusts each
    of them more than chance, which settles which class is the good one. No
    heuristic is believed to call more than ``wrong`` of the good texts bad, or
    less than ``right`` of the bad ones.
    """
    sees = np.stack([patterns == v for v in (-1, 0, 1)], -1).astype(float)  # pattern, heuristic, vote
    chance = np.array([[0.6, 0.2, 0.2], [0.1, 0.2, 0.7]])[:, None, :].repeat(patterns.shape[1], 1)
    share = np.array([0.3, 0.7])
    good = np.full(len(n), 0.5)
    for _ in range(turns):
        fit = np.log(share) + np.einsum("phv,chv->pc", sees, np.log(chance))
        fit = np.exp(fit - fit.max(axis=1, keepdims=True))
        fit /= fit.sum(axis=1, keepdims=True)
        good, before = fit[:, 1], good
        weight = fit * n[:, None]
        share = (weight.sum(axis=0) + 1) / (weight.sum() + 2)
        chance = np.einsum("pc,phv->chv", weight, sees) + 0.5
        chance /= chance.sum(axis=-1, keepdims=True)
        against = np.stack([chance[0, :, 0].clip(min=right), chance[1, :, 0].clip(max=wrong)])
        chance[:, :, 1:] *= ((1 - against) / (1 - chance[:, :, 0]))[:, :, None]
        chance[:, :, 0] = against
        if np.abs(good - before).max() < 1e-9:
            break
    return good


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features: row, slot and weight. Words and word shapes each have length one per text."""
    data, starts = utf8(column)
    row, hashed = words(data, starts, WORD)
    if not len(row):
        return row, row, np.zeros(0)
    _, begin, end, _ = spans(data, starts, WORD)
    kind = KIND[data]
    shape = sum(np.asarray(kind[np.clip(x, begin, end - 1)], np.uint64) << np.uint64(3 * i) for i, x in enumerate((begin, begin + 1, end - 3, end - 2, end - 1)))
    pair = shape.copy()
    pair[1:] += np.where(row[1:] == row[:-1], shape[:-1] + np.uint64(1), np.uint64(0)) << np.uint64(20)
    same = np.zeros(len(row), np.uint64)
    same[1:] = (hashed[1:] == hashed[:-1]) & (row[1:] == row[:-1])
    rows, slots, weights = [], [], []
    for family, value in enumerate((hashed, pair, same)):
        slot = (mixed(value * np.uint64(4) + np.uint64(family)) % np.uint64(SLOTS)).astype(np.int64)
        key, n = np.unique(row * SLOTS + slot, return_counts=True)
        at = key // SLOTS
        rows.append(at)
        slots.append(key % SLOTS)
        weights.append(n / np.sqrt(np.bincount(at, n**2.0))[at])
    return np.concatenate(rows), np.concatenate(slots), np.concatenate(weights)


def _featured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        pattern = (votes(measured(part.column("text"))[0]) + 1) @ 3 ** np.arange(len(HEURISTICS))
        row, slot, weight = features(part.column("text"))
        order = np.argsort(row, kind="stable")
        ends = np.searchsorted(row[order], np.arange(part.num_rows + 1))
        packed = [(slot[order[a:b]].astype("<u2").tobytes(), weight[order[a:b]].astype("<f4").tobytes()) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(pattern, pa.int32()), *(pa.array([x[i] for x in packed], pa.binary()) for i in (0, 1))], ["pattern", "slots", "weights"])


def fitted(row: np.ndarray, slot: np.ndarray, weight: np.ndarray, good: np.ndarray, turns: int = 150) -> np.ndarray:
    """Weights of a logistic scorer for soft labels; the last one is the constant."""
    scorer, moved = np.zeros(SLOTS + 1), np.full(SLOTS + 1, 1e-8)
    for _ in range(turns):
        margin = np.bincount(row, weight * scorer[slot], minlength=len(good)) + scorer[-1]
        error = (1 / (1 + np.exp(-margin)) - good) / len(good)
        step = np.append(np.bincount(slot, weight * error[row], minlength=SLOTS), error.sum()) + 1e-6 * scorer
        moved += step**2
        scorer -= 0.5 * step / np.sqrt(moved)
    return scorer


def learn(docs: DataFrame) -> np.ndarray:
    """Train the scorer on the texts of ``docs``: votes of all, features of at most 20,000 chosen by hash."""
    texts = docs.where("text is not null").select("text")
    counts = texts.mapInArrow(_voted, "pattern int, n long").groupBy("pattern").agg(F.sum("n").alias("n")).collect()  # at most 3 ** 7 rows
    if not counts:
        return np.zeros(SLOTS + 1)
    numbers = np.array([r.pattern for r in counts])
    good = accuracies(numbers[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3 - 1, np.array([r.n for r in counts], float), WRONG, RIGHT)
    known = dict(zip(numbers.tolist(), good))
    share = min(1.0, TRAINED_ON / sum(r.n for r in counts))
    some = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = some.mapInArrow(_featured, "pattern int, slots binary, weights binary").limit(TRAINED_ON).collect()
    slots = [np.frombuffer(r.slots, "<u2") for r in rows]
    row = np.repeat(np.arange(len(rows)), [len(x) for x in slots])
    weights = np.concatenate([np.zeros(0), *(np.frombuffer(r.weights, "<f4") for r in rows)])
    return fitted(row, np.concatenate([np.zeros(0, np.int64), *slots]).astype(np.int64), weights, np.array([known[r.pattern] for r in rows]))


def _scored(scorer: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            row, slot, weight = features(part.column("text"))
            margin = np.bincount(row, weight * scorer[slot], minlength=part.num_rows) + scorer[-1]
            has = np.bincount(row, minlength=part.num_rows) > 0
            yield part.append_column("quality", pa.array(np.where(has, 1 / (1 + np.exp(-margin)), 0.0)))

    return run


def scored(docs: DataFrame, scorer: np.ndarray) -> DataFrame:
    """``docs`` with quality, from 0 (bad) to 1 (good); null texts and texts without words have 0."""
    docs = docs.drop("quality")
    return docs.mapInArrow(_scored(scorer), docs.selectExpr("*", "0D as quality").schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, and whether it is worth keeping."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return scored(docs, learn(docs)).selectExpr("doc_id", "quality", "quality >= 0.5 as keep")
