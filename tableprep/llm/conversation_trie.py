"""The prefix trie of conversations: which openings are shared, and what sharing them saves.

Conversations are sorted by the digests of their turns and cut into ranges. The
range borders are conversations themselves; the trie of these few is the skeleton,
and every worker gets it. Any other node has all its conversations in one range, so
one sweep over a sorted range finishes it. What a range knows of the skeleton nodes
is added up over the ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.shared import written

#: In a path each turn takes 16 bytes for its digest and 8 for the bytes of its text.
DIGEST, TURN = 16, 24
PATH = """unhex(array_join(transform(messages, m -> concat(
    md5(concat(octet_length(coalesce(m.role, '')), ':', coalesce(m.role, ''), coalesce(m.text, ''))),
    lpad(hex(octet_length(coalesce(m.text, ''))), 16, '0'))), ''))"""
#: Bytes of paths in one range, and conversation ids in one piece of a long list of ids.
RANGE_BYTES, PIECE = 16 << 20, 20_000
BATCH = 10_000

FIGURES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
#: ``node`` is set for what a range adds to a skeleton node, ``parent`` for a finished node below one.
FOUND = f"{FIGURES}, node long, parent long, first long, ends string"


class Skeleton:
    """The trie of some paths. Nodes are numbered from the root, parents before their children."""

    def __init__(self, paths: Iterable[bytes]):
        self.child: dict[tuple[int, bytes], int] = {}
        self.parent, self.depth, self.size = [-1], [0], [0]
        for path in paths:
            node = 0
            for at in range(0, len(path), TURN):
                step = node, path[at : at + TURN]
                if step not in self.child:
                    self.child[step] = len(self.parent)
                    self.parent.append(node)
                    self.depth.append(self.depth[node] + 1)
                    self.size.append(int.from_bytes(step[1][DIGEST:], "big"))
                node = self.child[step]

    def finished(self, parts: dict[int, tuple]) -> list[tuple]:
        """Rows (node, *FIGURES), from the sums over the parts of each node that lie outside the skeleton."""
        least, convs, children, leaves, saved = map(list, zip(*(parts[node] for node in range(len(self.parent)))))
        for node in range(len(self.parent) - 1, -1, -1):
            leaves[node] = leaves[node] or 1
            saved[node] += (convs[node] - 1) * self.size[node]
            above = self.parent[node]
            if above >= 0:
                least[above] = min(least[node], least[above] if least[above] is not None else least[node])
                convs[above] += convs[node]
                children[above] += 1
                leaves[above] += leaves[node]
                saved[above] += saved[node]
        above = [least[p] if p >= 0 else None for p in self.parent]
        return list(zip(range(len(least)), least, self.depth, above, convs, children, leaves, saved))


class Node:
    """An open node of a sweep; ``number`` is its place in the skeleton, if it has one."""

    __slots__ = ("above", "number", "size", "depth", "least", "convs", "children", "leaves", "saved", "ends")

    def __init__(self, above: Node | None, number: int | None, size: int):
        self.above, self.number, self.size = above, number, size
        self.depth = above.depth + 1 if above else 0
        self.least, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends = None if number is None else []

    def add(self, least: int, convs: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.convs += convs


class Sweep:
    """One pass over a sorted range of conversations; ``rows`` fills with rows of FOUND."""

    def __init__(self, skeleton: Skeleton, piece: int):
        self.child, self.piece = skeleton.child, piece
        self.open = [Node(None, 0, 0)]
        self.last: tuple[bytes | None, int | None] = (None, None)
        self.below: list[Node] = []
        self.rows: list[tuple] = []

    def take(self, path: bytes, conv: int) -> None:
        if (path, conv) == self.last:
            return
        before = self.last[0] or b""
        self.last = path, conv
        if path != before:
            at = 0
            while at < len(before) and path[at : at + TURN] == before[at : at + TURN]:
                at += TURN
            self.close(at // TURN + 1)
            for at in range(at, len(path), TURN):
                turn, above = path[at : at + TURN], self.open[-1]
                number = None if above.number is None else self.child.get((above.number, turn))
                self.open.append(Node(above, number, int.from_bytes(turn[DIGEST:], "big")))
        node = self.open[-1]
        node.add(conv, 1)
        if node.number is None:
            node.ends = node.ends or hashlib.sha256()
            node.ends.update(b"%s%d" % (b"," if node.convs > 1 else b"", conv))
        else:
            node.ends.append(conv)
            if len(node.ends) == self.piece:
                self.part(node)

    def close(self, keep: int) -> None:
        """Close all open nodes but the first ``keep``."""
        while len(self.open) > keep:
            node = self.open.pop()
            if node.number is not None:
                self.part(node)
                continue
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.size
            above = node.above
            above.add(node.least, node.convs)
            above.children += 1
            above.leaves += node.leaves
            above.saved += node.saved
            self.below.append(node)
            if above.number is not None:
                # All of this branch is known, so it can go.
                for x in self.below:
                    top = x.above.number
                    ends = (x.ends or hashlib.sha256()).hexdigest()
                    self.rows.append((x.least, x.depth, x.above.least if top is None else None, x.convs, x.children, x.leaves, x.saved, None, top, None, ends))
                self.below = []

    def part(self, node: Node) -> None:
        """Hand over what is known of a skeleton node and start it anew."""
        first = node.ends[0] if node.ends else None
        self.rows.append((node.least, node.depth, None, node.convs, node.children, node.leaves, node.saved, node.number, None, first, ",".join(map(str, node.ends))))
        node.least, node.convs, node.children, node.leaves, node.saved, node.ends = None, 0, 0, 0, 0, []


def _swept(held, piece: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [column.split()[0] for column in FOUND.split(", ")]
    types = [pa.string() if name == "ends" else pa.int64() for name in names]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sweep = Sweep(held.value, piece)
        for batch in batches:
            for path, conv in zip(batch.column("path"), batch.column("conv_id").to_pylist()):
                sweep.take(path.as_py(), conv)
                if len(sweep.rows) >= BATCH:
                    yield packed(sweep.rows)
                    sweep.rows = []
        if sweep.last[0] is not None:
            sweep.close(0)
            yield packed(sweep.rows)

    return run


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, from pieces in order."""
    node, digest = None, None
    for batch in batches:
        for number, ids in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if number != node:
                if digest:
                    yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})
                node, digest = number, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if digest:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(conversations: DataFrame, piece: int = PIECE) -> DataFrame:
    """The trie of ``conversations`` (conv_id, messages: an array of role and text).

    A node stands for the conversations that open with the same turns; the root,
    at depth 0, for all of them. Returns one row for each node: conv_id (the
    smallest), depth, parent_conv_id (conv_id of the node above; null for the root),
    n_convs, n_children, n_leaves (nodes without children in its subtree, itself
    included), saved_tokens (over its subtree, the bytes of each node's last text
    for every conversation but one) and ends_sha256 (of the ids, in ascending order
    and joined by commas, of the conversations that end there).

    Null roles and texts count as empty, null messages as no turns. Rows without
    a conv_id take no part, repeated rows count once, and further columns are
    ignored. No conversations: no rows. A task holds the digests of one
    conversation at a time, 24 bytes a turn, the open branch below the skeleton, and
    ``piece`` ids of a node that ends many.
    """
    spark = conversations.sparkSession
    paths = conversations.where("conv_id is not null").selectExpr("cast(conv_id as bigint) as conv_id", f"coalesce({PATH}, X'') as path")
    paths = written(paths, "conversation-paths")
    size = paths.agg(F.sum(F.length("path"))).first()[0]
    if size is None:
        return spark.createDataFrame([], f"{FIGURES}, ends_sha256 string")
    count = max(spark.sparkContext.defaultParallelism, 1 + size // RANGE_BYTES)
    ranges = paths.repartitionByRange(count, "path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    borders = ranges.groupBy(F.spark_partition_id()).agg(F.min("path").alias("path")).collect()
    skeleton = Skeleton(bytes(row.path) for row in borders)
    found = written(ranges.mapInArrow(_swept(spark.sparkContext.broadcast(skeleton), piece), FOUND), "conversation-nodes")

    parts = found.where("node is not null")
    names = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    sums = parts.groupBy("node").agg(F.min("conv_id"), *(F.sum(name) for name in names)).collect()
    rows = skeleton.finished({row[0]: tuple(row)[1:] for row in sums})
    shared = spark.createDataFrame(rows, f"node long, {FIGURES}")
    # Most skeleton nodes end few conversations; a node that ends very many has them in pieces.
    ends = parts.where("first is not null").select("node", "first", "ends")
    ends = ends.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hashed, "node long, ends_sha256 string")
    columns = [column.split()[0] for column in FIGURES.split(", ")]
    top = shared.join(ends, "node", "left").select(*columns, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    # The skeleton has at most one path for each range, and the workers hold it already.
    above = F.broadcast(shared.selectExpr("node as parent", "conv_id as __above"))
    rest = found.where("node is null").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "__above"))
    return top.unionByName(rest.select(*columns, F.col("ends").alias("ends_sha256")))
