"""Benchmark decontamination: find runs of benchmark words in documents.

Each benchmark item gives its windows of ten consecutive words. All windows are
searched at once after Wu and Manber: a table tells for every block of bytes how
far the search may jump because no window can end nearby; where it may not jump,
the block picks the few windows that could stand there, and these are compared
directly. Many stretches of a batch of texts are searched side by side.

Items are taken in blocks of bounded size, each sent to the workers once. The
documents pass through one search per block without a shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.shared import slices, spans, table, utf8, word_bytes

WINDOW = 10
WORD = word_bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Characters of benchmark text that one search holds.
ITEM_CHARS = 2_000_000
TABLE_BITS = 18
#: Windows shorter than these many bytes are searched apart, as the shortest one limits every jump.
LENGTH_CLASSES = (24, 12, 6, 0)


class Search:
    """Multi-pattern search over a byte buffer; every pattern is at least three bytes long."""

    def __init__(self, patterns: list[bytes]):
        self.shortest = min(map(len, patterns))
        self.block = min(8, self.shortest)
        self.jump = np.full(1 << TABLE_BITS, self.shortest - self.block + 1, np.int64)
        self.ending: dict[int, list[tuple[bytes, int]]] = defaultdict(list)
        heads = np.frombuffer(b"".join(p[: self.shortest] for p in patterns) + bytes(8), np.uint8)
        at = np.arange(len(patterns)) * self.shortest
        for end in range(self.block, self.shortest + 1):
            slot = self._slots(heads, at + end)
            np.minimum.at(self.jump, slot, self.shortest - end)
        for key, pattern, number in zip(slot.tolist(), patterns, range(len(patterns))):
            self.ending[key].append((pattern, number))

    def _slots(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The table slot of the block before each position; ``data`` has eight bytes to spare."""
        blocks = np.ndarray(len(data) - 7, "<u8", data, 0, (1,))[ends - self.block]
        blocks = blocks << np.uint64(64 - 8 * self.block)
        return ((blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, data: np.ndarray, text: bytes, stretch: int = 512) -> Iterator[tuple[int, int]]:
        """(position, pattern number) of every occurrence in ``text``; ``data`` is the same with eight bytes more."""
        at = np.arange(self.shortest, len(text) + 1, stretch)
        until = np.minimum(at + stretch, len(text) + 1)
        while len(at):
            slot = self._slots(data, at)
            jump = self.jump[slot]
            stop = jump == 0
            for end, key in zip(at[stop].tolist(), slot[stop].tolist()):
                for pattern, number in self.ending.get(key, ()):
                    if text.startswith(pattern, end - self.shortest):
                        yield end - self.shortest, number
            at = at + np.maximum(jump, 1)
            going = at < until
            at, until = at[going], until[going]


class Windows:
    """The windows of some benchmark items, ready to be searched."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int = WINDOW):
        held: dict[bytes, set[str]] = defaultdict(set)
        for name, text in items:
            found = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
            for i in range(max(1, len(found) - window + 1) if found else 0):
                held[f" {' '.join(found[i : i + window])} ".encode()].add(name)
        patterns = list(held)
        self.items = [held[p] for p in patterns]
        self.words = [p.count(b" ") - 1 for p in patterns]
        self.searches = []
        for least, most in zip(LENGTH_CLASSES, (1 << 62, *LENGTH_CLASSES)):
            chosen = [i for i, p in enumerate(patterns) if least <= len(p) < most]
            if chosen:
                self.searches.append((Search([patterns[i] for i in chosen]), chosen))

    def hits(self, column: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[set[str]]]:
        """For each text: its number of words, a flag for each word that a window covers, and the items found."""
        data, starts = utf8(column)
        letters, begin, end, row = spans(data, starts, WORD)
        count = np.bincount(row, minlength=len(column))
        first = np.cumsum(count) - count
        length = end - begin
        # " word word " for each text, with a byte between texts that no window holds.
        new = np.diff(row, prepend=-1) != 0
        place = np.cumsum(length + 1 + 2 * new) - length
        plain = np.full(int(place[-1] + length[-1]) + 9 if len(place) else 8, 32, np.uint8)
        plain[np.repeat(place - (np.cumsum(length) - length), length) + np.arange(len(letters))] = letters
        plain[place[new] - 2] = 0
        text = plain[:-8].tobytes()
        cover = np.zeros(len(row) + 1, np.int32)
        items: list[set[str]] = [set() for _ in range(len(column))]
        for search, numbers in self.searches:
            for at, number in search.find(plain, text):
                word = int(np.searchsorted(place, at + 1))
                cover[word] += 1
                cover[word + self.words[numbers[number]]] -= 1
                items[row[word]] |= self.items[numbers[number]]
        hit = np.cumsum(cover[:-1]) > 0
        return count, [hit[a : a + n] for a, n in zip(first, count)], items


def _searched(held, last: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            count, hit, items = held.value.hits(part.column("text"))
            before = zip(part.column("__hit").to_pylist(), part.column("__items").to_pylist())
            for i, (flags, names) in enumerate(before):
                if flags:
                    hit[i] = hit[i] | np.unpackbits(np.frombuffer(flags, np.uint8), count=len(hit[i])).astype(bool)
                items[i] |= set(names or ())
            found = {
                "__words": pa.array(count, pa.int64()),
                "__hits": pa.array([int(x.sum()) for x in hit], pa.int64()),
                "__hit": pa.array([None if last or not x.any() else np.packbits(x).tobytes() for x in hit], pa.binary()),
                "__items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([found.get(name, part.column(i)) for i, name in enumerate(part.schema.names)], part.schema.names)

    return run


def _marked(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``docs`` with __words, __hits (words covered) and __items (names found, sorted)."""
    spark = docs.sparkSession
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null").distinct()
    blocks = 1 + int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS
    found = docs.selectExpr("*", "0L as __words", "0L as __hits", "cast(null as binary) as __hit", "cast(null as array<string>) as __items")
    for k in range(blocks):
        block = items.where(F.expr(f"pmod(xxhash64(text), {blocks}) = {k}")).collect()  # about ITEM_CHARS characters
        held = spark.sparkContext.broadcast(Windows(block, window))
        found = found.mapInArrow(_searched(held, k == blocks - 1), found.schema)
    return found.drop("__hit")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document stands in the benchmark ``items`` (item_id, text).

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, A-Z in lower case. A window is ``window`` consecutive words of
    an item, or all words of a shorter item. Returns one row for each row of
    ``docs`` (doc_id, text): doc_id, n_words, n_hit (words inside a window that
    occurs in the text), items (names of the items found, sorted as text) and
    contaminated (any word hit). Null texts have no words. Items without words
    are never found; an item without an id is named by the empty string.
    """
    found = _marked(docs.select("doc_id", "text"), items, window)
    return found.selectExpr("doc_id", "__words as n_words", "__hits as n_hit", "__items as items", "__hits > 0 as contaminated")


def without_benchmarks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the rows whose text holds a window of a benchmark item."""
    return _marked(docs, items, window).where("__hits = 0").drop("__words", "__hits", "__items")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and how much of them."""
    found = contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.selectExpr(
        "doc_id", "n_words", "n_hit", "cast(size(items) as bigint) as n_items", "sha2(array_join(items, ','), 256) as items_sha256", "contaminated"
    )
