"""A Merkle manifest of a dataset: one root that vouches for every row, and a proof for each.

The rows of each group are the leaves of a tree; the roots of the groups are the
leaves of one more. Digests travel forward in time: a node waits in a queue until
those of its children have arrived, and hands its own to its parent. Then the sweep
runs backwards, and each node hands its children the siblings on the way to the root.
Trees are cut into blocks of 8**4 leaves. Between blocks the queue is a written table
that Spark sorts, so a task never holds more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprep.llm.shared import by_key, written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN, LEVELS = 8, 4
STEPS = "array<struct<before: string, after: string>>"
STEP_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf(fields: Sequence[str] = FIELDS) -> str:
    """SQL for the digest of a row: each value with its length in bytes, so that no two rows read alike."""
    plain = [f"cast({field} as string)" for field in fields]
    return f"sha2(concat({', '.join(f'''coalesce(concat(octet_length({x}), ':', {x}), '-')''' for x in plain)}), 256)"


def folded(digest: str, proof: str = "proof") -> str:
    """SQL for the root that follows from a leaf's digest and its proof."""
    return f"aggregate({proof}, {digest}, (node, step) -> sha2(concat(step.before, node, step.after), 256))"


def joined(digests: Iterable[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def runs(digests: Sequence[str], levels: int) -> Iterator[tuple[int, int, list[str]]]:
    """The families of a tree over ``digests``, children first: level and end of the parent, digests of its children.

    A node is labelled by where its leaves end, were they complete, and by its level.
    """
    waiting = [((i // FAN + 1) * FAN, 1, i, digest) for i, digest in enumerate(digests)] if levels else []
    while waiting:
        end, level = waiting[0][:2]
        family = []
        while waiting and waiting[0][:2] == (end, level):
            family.append(heappop(waiting)[3])
        yield level, end, family
        if level < levels:
            reach = FAN ** (level + 1)
            heappush(waiting, (-(-end // reach) * reach, level + 1, end, joined(family)))


def height(leaves: int, most: int) -> int:
    """Levels of a block: ``most`` where its tree has more blocks, else up to the one node that remains."""
    levels = 0
    while levels < most and FAN**levels < leaves:
        levels += 1
    return levels


def proofs(digests: Sequence[str], levels: int, above: list[dict]) -> list[list[dict]]:
    """For each of ``digests`` its siblings up to the root; ``above`` are those of the block."""
    handed = {(levels, FAN**levels): above}
    for level, end, family in reversed(list(runs(digests, levels))):
        rest = handed.pop((level, end))
        for k, _ in enumerate(family):
            step = {"before": "".join(family[:k]), "after": "".join(family[k + 1 :])}
            handed[level - 1, end - FAN**level + (k + 1) * FAN ** (level - 1)] = [step, *rest]
    return [handed[0, i + 1] for i in range(len(digests))]


def _tops(levels: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The last node of each block, as a node of the tree above the blocks."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in by_key(batches, "block"):
            first, digests = block.slice(0, 1).to_pylist()[0], block.column("digest").to_pylist()
            top = digests[0]
            for _, _, family in runs(digests, height(first["size"], levels)):
                top = joined(family)
            yield pa.RecordBatch.from_pydict(
                {"tree": [first["tree"]], "place": [first["place"] // FAN**levels], "size": [-(-first["size"] // FAN**levels)], "digest": [top]}
            )

    return run


def _delivered(names: list[str], levels: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The first row of each block carries what the block's top node was handed."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in by_key(batches, "block"):
            message = block.slice(0, 1).to_pylist()[0]
            block = block.slice(1)
            found = proofs(block.column("digest").to_pylist(), height(block.column("size")[0].as_py(), levels), message["proof"])
            for batch in block.to_batches(10_000):
                here, found = found[: len(batch)], found[len(batch) :]
                new = {"proof": pa.array(here, STEP_TYPE)} | {name: pa.array([message[name]] * len(batch), pa.string()) for name in ("subroot", "root")}
                yield pa.RecordBatch.from_arrays([new.get(name, batch.column(name)) for name in names], names)

    return run


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number the rows of each ``tree`` in ``order`` (place, from 0) and count them (size), without one task per tree."""
    part = F.spark_partition_id()
    rows = written(rows.repartitionByRange("tree", *order).withColumn("part", part), "manifest-leaves")
    parts = Window.partitionBy("tree").orderBy("part")
    counts = rows.groupBy("tree", "part").count().select(
        "tree", "part", (F.sum("count").over(parts) - F.col("count")).alias("before"), F.sum("count").over(Window.partitionBy("tree")).alias("size")
    )
    here = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return rows.withColumn("here", here).join(counts, ["tree", "part"]).withColumn("place", F.col("before") + F.col("here")).drop("part", "before", "here")


def _proven(nodes: DataFrame, levels: int, last: bool = False) -> DataFrame:
    """Add proof, subroot and root to ``nodes`` (tree, place, size, digest)."""
    blocks = f"concat(tree, '/', place div {FAN**levels})"
    if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
        if last:
            return nodes.selectExpr("*", f"cast(array() as {STEPS}) as proof", "digest as subroot", "digest as root")
        # One node is left of each tree: these are the leaves of the last one.
        names = _placed(nodes.selectExpr("'' as tree", "tree as name", "digest"), ["name"])
        tops = _proven(names, levels, last=True).selectExpr("name as tree", "proof", "digest as subroot", "root")
        return nodes.join(tops, "tree")
    keyed = nodes.withColumn("block", F.expr(blocks))
    dealt = keyed.select("tree", "place", "size", "digest", "block").repartition("block").sortWithinPartitions("block", "place")
    tops = written(dealt.mapInArrow(_tops(levels), "tree string, place long, size long, digest string"), "manifest-nodes")
    above = _proven(tops, levels, last).selectExpr("tree", "-1L as place", "concat(tree, '/', place) as block", "proof", "subroot", "root")
    both = keyed.unionByName(above, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "place")
    return both.mapInArrow(_delivered(both.columns, levels), both.schema).drop("block")


def manifest(docs: DataFrame, group: str = "lang", key: str = "doc_id", fields: Sequence[str] = FIELDS, keep: Sequence[str] = (), levels: int = LEVELS) -> DataFrame:
    """The proof of each row of ``docs``.

    Every eight neighbouring digests give the one above them, until one is left for
    each ``group`` (subroot); in order of the group, null first, these are joined in
    the same way to the root. Returns ``key``, the columns in ``keep``, leaf (the
    digest of ``fields``), proof (for each level up to the root the digests before
    and after the node), subroot and root. ``folded`` follows a proof.

    Rows are ordered by ``key``, null first; rows that share one, by digest. Null
    and empty values give different digests, repeated rows are leaves of their own,
    and columns outside ``fields`` and ``keep`` do not matter. No rows: no manifest.
    A task holds a block of 8**levels rows; the proofs do not depend on that.
    """
    # "=" keeps the order of the groups and tells the empty one from null.
    kept = [f"`{name}` as `kept {name}`" for name in keep]
    rows = docs.selectExpr(f"coalesce(concat('=', cast({group} as string)), '') as tree", f"{key} as key", f"{leaf(fields)} as digest", *kept)
    placed = written(_placed(rows, ["key", "digest"]), "manifest-places")
    return _proven(placed, levels).selectExpr(f"key as {key}", *(f"`kept {name}` as `{name}`" for name in keep), "digest as leaf", "proof", "subroot", "root")
