"""Helpers the corpus operators share: written tables, text buffers, hashing, components."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.session import checkpoint_root, scratch_path, shuffled_if_large

SLICE_BYTES = 2 << 20
#: Links that one task connects at a time.
TASK_LINKS = 1 << 18


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a reused table below the cluster's shared checkpoint folder and read it back.

    The files survive lost executors and cut the lineage. Only a session
    without that setting gets a temporary folder of its own.
    """
    spark = df.sparkSession
    if checkpoint_root(spark) is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_unused() -> None:
    """Return freed memory to the system; allocators keep it otherwise, in every worker that waits for later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


_loaded: dict[tuple, Any] = {}


def loaded(build: Callable[..., Any], *args: Any) -> Any:
    """``build(*args)``, which a worker keeps until it needs another such object.

    Workers go on to later stages. Vocabularies and tables of letters, with all that
    was learned from texts, would add up in their memory.
    """
    key = (build, args)
    if key not in _loaded:
        _loaded.clear()
        release_unused()
        _loaded[key] = build(*args)
    return _loaded[key]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column end to end, and where each row starts; null counts as empty."""
    column = column.fill_null("")
    starts, data = column.buffers()[1:]
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0 or starts is None or data is None or data.size == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    rows = np.frombuffer(starts, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[rows[0] : rows[-1]], rows - rows[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``limit`` bytes of text, or one longer row.

    The memory of a task then depends on its longest text, not on the rows in a batch.
    """
    for batch in batches:
        starts = utf8(batch.column(column))[1]
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, side="right")) - 1)
            yield batch.slice(row, end - row)
            row = end
    release_unused()


def by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The consecutive rows of each key, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for begin, end in zip(cuts, cuts[1:]):
            if held and keys[begin] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = keys[begin]
    if held:
        yield pa.Table.from_batches(held)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_KEYS = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=4)
def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, 0xD6E8FEB86659FD93, np.uint64), dtype=np.uint64)


def powers(length: int) -> np.ndarray:
    return _powers(1 << max(12, int(length - 1).bit_length()))


def word_bytes(separators: Iterable[int]) -> np.ndarray:
    """For each byte its form inside a word, A-Z in lower case, or 0 where it separates words."""
    form = np.arange(256, dtype=np.uint8)
    form[65:91] += 32
    form[list(separators)] = 0
    return form


def spans(data: np.ndarray, starts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a text buffer: their bytes end to end, and where each begins, ends and which row it is in."""
    low = form[data]
    inside = low != 0
    edges = starts[starts < len(data)]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    ends[:-1] &= ~inside[1:]
    before = edges[edges > 0] - 1
    ends[before] = inside[before]
    begin = np.flatnonzero(begins)
    return low[inside], begin, np.flatnonzero(ends) + 1, np.searchsorted(starts, begin, side="right") - 1


def words(data: np.ndarray, starts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every word of a text buffer."""
    letters, begin, end, row = spans(data, starts, form)
    if not len(begin):
        return row, np.zeros(0, np.uint64)
    length = end - begin
    first = np.cumsum(length) - length
    within = np.arange(len(letters)) - np.repeat(first, length)
    value = BYTE_KEYS[letters] * powers(int(length.max()))[within]
    return row, mixed(np.add.reduceat(value, first) + length.astype(np.uint64))


def _starred(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links by one from each node to the smallest node they connect it to, ``TASK_LINKS`` at a time."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
        if held and (batch is None or sum(x.num_rows for x in held) >= TASK_LINKS):
            links = pa.Table.from_batches(held)
            held = []
            nodes, ends = np.unique(np.concatenate([links.column(c).to_numpy() for c in ("a", "b")]), return_inverse=True)
            a, b = ends.reshape(2, -1)
            least = np.arange(len(nodes))
            while (least[a] != least[b]).any():
                x, y = least[a], least[b]
                np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
                while (least[least] != least).any():
                    least = least[least]
            moved = np.flatnonzero(least != np.arange(len(nodes)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[least[moved]])], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (node, component) for each linked node.

    Each task first connects the links it holds, which settles a table of up to
    ``TASK_LINKS`` links. Larger ones alternate this with two star contractions,
    each a pair of shuffles over the links, until each node has one link, to the
    centre of its star; the number of rounds grows with the logarithm of the
    longest path. ``component`` is the smallest node. No links: no rows.
    """

    def pull(pairs: DataFrame, both: bool) -> DataFrame:
        """Link the neighbours of each node to the smallest of them."""
        if both:
            pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        near = pairs.join(least, "a")
        kept = near.where("b > a") if both else near.where("b != least")
        moved = kept.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not both:
            moved = moved.unionByName(least.where("a != least").select("a", F.col("least").alias("b")))
        return moved.distinct()

    def connected(pairs: DataFrame) -> DataFrame:
        return written(pairs.select("a", "b").mapInArrow(_starred, "a long, b long"), "links")

    links = connected(links)
    while (parts := -(-links.count() // TASK_LINKS)) > 0:
        links = connected(links.coalesce(parts))
        if parts == 1:
            break
        ends = links.selectExpr("a as node", "1 as up").unionByName(links.selectExpr("b as node", "0 as up"))
        if not ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 0 and n > 1").count():
            break
        links = written(pull(pull(links, True), False), "links")
    return shuffled_if_large(
        links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
            links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
        )
    )
