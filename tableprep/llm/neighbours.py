"""Nearest neighbours by multiprobe p-stable hashing.

Vectors are split into bands of similar length and lifted to the length of the
longest in their band, so that the nearest lifted vector has the largest inner
product. Each table hashes a vector to the cell it falls into on a
few random lines. A query visits its own cell and neighbouring ones, those first
that it lies closest to, as they most likely hold its neighbours. What the tables
find is merged and ranked by the exact inner product.

Vectors and queries are dealt to blocks of bounded size that meet pairwise; every
vector is indexed within its block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.llm.shared import by_key, table

TABLES, LINES, WIDTH, PROBES = 12, 10, 2.5, 100
BLOCK, QUERIES = 8192, 4096
#: Partitions that pairs of blocks are dealt to in turn, at most.
PARTITIONS = 20_000
#: How many times as long as the shortest the longest vector of a band may be, and the vectors from which on a band is hashed.
BAND, HASHED = 1.25, 128
#: Keeps the cell numbers of different tables apart.
TABLE_NAMES = np.arange(TABLES) << 48


@lru_cache(maxsize=2)
def lines(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions and offsets of all tables."""
    rng = np.random.default_rng(20)
    return rng.normal(size=(dimensions, TABLES * LINES)), rng.uniform(size=TABLES * LINES)


def cells(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each lifted vector in each table, and how far into it the vector lies on each line."""
    direction, offset = lines(points.shape[1])
    at = (points @ direction / WIDTH + offset).reshape(len(points), TABLES, LINES)
    return np.floor(at).astype(np.int64), at - np.floor(at)


def named(cell: np.ndarray) -> np.ndarray:
    """One number for each cell of a table; a shared number only adds candidates."""
    return (cell * (2 * np.arange(1, LINES + 1) ** 9 + 1)).sum(axis=-1)


@lru_cache(maxsize=1)
def steps() -> tuple[np.ndarray, np.ndarray]:
    """The steps to neighbouring cells that change up to four lines: which borders each crosses, and what it adds to the cell's number."""
    moves = np.array([s for s in product((-1, 0, 1), repeat=LINES) if np.count_nonzero(s) <= 4], np.int64)
    return np.hstack([moves == -1, moves == 1]).T.astype(np.float64), named(moves)


def visited(home: np.ndarray, within: np.ndarray) -> np.ndarray:
    """The numbers of the cells that a query visits in each table.

    The squared distance to a neighbouring cell tells how likely a neighbour lies there.
    """
    crossed, added = steps()
    far = np.hstack([within**2, (1 - within) ** 2]) @ crossed
    return named(home)[:, None] + added[np.argpartition(far, PROBES, axis=1)[:, :PROBES]]


class Index:
    """The vectors of a band by table and cell."""

    def __init__(self, band: np.ndarray, lifted: np.ndarray):
        names = (named(cells(lifted)[0]) + TABLE_NAMES).ravel()
        order = np.argsort(names, kind="stable")
        self.places = band[order // TABLES]
        self.names, first = np.unique(names[order], return_index=True)
        self.first = np.append(first, len(order))

    def within(self, names: np.ndarray) -> np.ndarray:
        """The places of the vectors in these cells; one found in several tables is repeated."""
        at = np.searchsorted(self.names, names)
        at = at[self.names[np.minimum(at, len(self.names) - 1)] == names]
        count = self.first[at + 1] - self.first[at]
        return self.places[np.repeat(self.first[at] - np.cumsum(count) + count, count) + np.arange(count.sum())]


def bands(size: np.ndarray) -> Iterator[np.ndarray]:
    """The places of vectors of similar length, longest first."""
    order = np.argsort(-size, kind="stable")
    first = 0
    while first < len(order):
        last = int(np.searchsorted(-size[order], -size[order[first]] / BAND, side="right"))
        yield order[first:last]
        first = last


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """(query, neighbour, inner product) of the k nearest found for each query, from one block of vectors."""
    size = np.linalg.norm(vectors, axis=1)
    always = np.zeros(len(ids), bool)
    hashed = []
    for band in bands(size):
        if len(band) < HASHED:
            always[band] = True
            continue
        longest = size[band[0]]
        hashed.append(Index(band, np.column_stack([vectors[band] / longest, np.sqrt(np.maximum(0, 1 - (size[band] / longest) ** 2))])))
    length = np.linalg.norm(queries, axis=1)
    home, within = cells(np.column_stack([queries / length[:, None], np.zeros(len(queries))]))
    for q in range(len(queries)):
        found = always.copy()
        if hashed:
            names = np.sort((visited(home[q], within[q]) + TABLE_NAMES[:, None]).ravel())
            for index in hashed:
                found[index.within(names)] = True
        other = ids != query_ids[q]
        found &= other
        some = np.flatnonzero(found if np.count_nonzero(found) >= k else other)
        if len(some) > k:
            # A fast product may round differently from row to row, so all that come close are scored again.
            rough = vectors[some] @ queries[q]
            some = some[rough >= np.partition(rough, -k)[-k] - 1e-9 * length[q] * size.max()]
        score = (vectors[some] * queries[q]).sum(axis=1)
        for i in np.lexsort((ids[some], -score))[:k]:
            yield int(query_ids[q]), int(ids[some[i]]), float(score[i])


def _searched(k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_key(batches, "cell"):
            asks = group.column("asks").to_numpy()
            ids = group.column("vec_id").to_numpy()
            vectors = group.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
            found = list(nearest(ids[~asks], vectors[~asks], ids[asks], vectors[asks], k)) if asks.any() and not asks.all() else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64()), pa.array([x[2] for x in found], pa.float64())],
                ["query_id", "vec_id", "score"],
            )

    return run


def neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors found nearest to each query by inner product.

    Both tables hold vec_id and embedding; a query never finds its own vec_id.
    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller
    vec_id. Left out are rows without a vec_id and embeddings that are null, all
    zero, hold null or non-finite numbers, or differ in length from most. Rows
    that repeat a query count once. At least nine in ten of the true neighbours
    are found on data as unstructured as random directions.
    """
    usable = "vec_id is not null and exists(embedding, x -> x != 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors, queries = (x.select("vec_id", "embedding").where(usable) for x in (vectors, queries))
    length = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.selectExpr("vec_id as query_id", "0 as rank", "vec_id", "0D as score")
    vectors, queries = (x.where(F.size("embedding") == length.n) for x in (vectors, queries.distinct()))
    blocks, asked = 1 + vectors.count() // BLOCK, 1 + queries.count() // QUERIES
    split = "int(pmod(xxhash64(vec_id, embedding), {}))"
    met = vectors.selectExpr("*", "false as asks", f"{split.format(blocks)} as x", f"explode(sequence(0, {asked - 1})) as y").unionByName(
        queries.selectExpr("*", "true as asks", f"{split.format(asked)} as y", f"explode(sequence(0, {blocks - 1})) as x")
    )
    met = met.selectExpr(f"x * {asked}L + y as cell", "vec_id", "asks", "embedding")
    met = met.repartitionById(min(blocks * asked, PARTITIONS), F.expr(f"int(cell % {PARTITIONS})")).sortWithinPartitions("cell")
    found = met.mapInArrow(_searched(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = table(spark, root, "embeddings")
    return neighbours(vectors, vectors.where("vec_id % 20 = 0"))
