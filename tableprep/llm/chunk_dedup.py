"""Repeated passages by content-defined chunks.

A gear hash rolls over the bytes of a text; where its value is the smallest in a
stretch, a chunk ends. The cut depends on the bytes around it alone, so a passage
falls into the same chunks wherever it stands, and an insertion moves only the cuts
beside it. Short runs of neighbouring chunks are matched by digest, so whatever
matches stands in another document in one piece; overlapping runs make a passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.shared import BYTE_KEYS, mixed, powers, slices, table, utf8

FACTOR = 0xD6E8FEB86659FD93
GEAR = (BYTE_KEYS >> np.uint64(32)).astype(np.uint32)
#: Bytes the rolling hash looks back, bytes of a stretch that holds a cut, and the least distance of cuts with equal hashes.
REACH, STRETCH, NEAREST = 16, 44, 8
#: Least bytes of a run. Any shared passage of REACH + 2 * STRETCH + RUN bytes holds one.
RUN = 64


def smallest(values: np.ndarray, stretch: int) -> np.ndarray:
    """Whether each value is the smallest of some ``stretch`` consecutive ones; stretches that hold a 0 have none."""
    if len(values) < stretch:
        return np.zeros(len(values), bool)

    def slid(pick: np.ufunc, row: np.ndarray) -> np.ndarray:
        reach = 1
        while reach < stretch:
            step = min(reach, stretch - reach)
            row = pick(row[:-step], row[step:])
            reach += step
        return row

    edge = np.zeros(stretch - 1, values.dtype)
    return (values > 0) & (values == slid(np.maximum, np.concatenate([edge, slid(np.minimum, values), edge])))


def chunks(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The chunks of each text: row, first byte, end, digest."""
    data, starts = utf8(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none, none
    rolled, reach = GEAR[data], 1
    while reach < REACH:
        rolled[reach:] += rolled[:-reach] << np.uint32(reach)
        reach *= 2
    rolled |= np.uint32(1)
    rolled[:-1][(data[1:] & 0xC0) == 0x80] = 0xFFFFFFFF  # whole characters
    # Near its start a text has too few bytes for the hash. The zeros also keep texts apart.
    rolled[np.arange(len(data)) - np.repeat(starts[:-1], np.diff(starts)) < REACH - 1] = 0
    at = np.flatnonzero(smallest(rolled, STRETCH))
    # Text that repeats itself every few bytes is cut about as often as other text.
    again = np.append(False, (np.diff(at) < NEAREST) & (rolled[at[1:]] == rolled[at[:-1]]))[: len(at)]
    part = (at - np.maximum.accumulate(np.where(again, 0, at))) // (STRETCH // 2)
    at = at[~again | (np.diff(part, prepend=0) > 0)] + 1
    edges = np.unique(np.concatenate([starts, at]))
    begin, end = edges[:-1], edges[1:]
    length = end - begin
    within = np.arange(len(data)) - np.repeat(begin, length)
    digest = mixed(np.add.reduceat(BYTE_KEYS[data] * powers(int(length.max()))[within], begin) + length.astype(np.uint64))
    row = np.searchsorted(starts, begin, side="right") - 1
    return row, begin - starts[row], end - starts[row], digest.view(np.int64)


def runs(row: np.ndarray, begin: np.ndarray, end: np.ndarray, digest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shortest runs of chunks with at least RUN bytes, from each chunk on and up to each chunk: row, first byte, end, digest."""
    # Rows lie so far apart that one search serves all.
    far = row << 40
    first, last = np.arange(len(row)), np.arange(len(row))
    until = np.searchsorted(far + end, far + begin + RUN)
    since = np.searchsorted(far + begin, far + end - RUN, side="right") - 1
    ahead, back = until < len(row), since >= 0
    ahead[ahead] = row[until[ahead]] == row[ahead]
    back[back] = row[since[back]] == row[back]
    pair = np.unique(np.concatenate([first[ahead] * len(row) + until[ahead], since[back] * len(row) + last[back]]))
    a, b = pair // max(1, len(row)), pair % max(1, len(row))
    # Sums of powers up to each chunk, taken back to the first chunk of a run.
    power = np.cumprod(np.full(len(row) + 1, FACTOR, np.uint64), dtype=np.uint64)
    undo = np.cumprod(np.full(len(row) + 1, pow(FACTOR, -1, 1 << 64), np.uint64), dtype=np.uint64)
    total = np.append(np.uint64(0), np.cumsum(digest.view(np.uint64) * power[:-1], dtype=np.uint64))
    return row[a], begin[a], end[b], mixed((total[b + 1] - total[a]) * undo[a]).view(np.int64)


def _chunked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        row, begin, end, digest = runs(*chunks(part.column("text")))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(row)), part.column("copy").take(pa.array(row)), pa.array(begin, pa.int32()), pa.array(end - begin, pa.int32()), pa.array(digest)],
            ["doc_id", "copy", "begin", "size", "digest"],
        )


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping runs become passages that touch at most; each byte goes to the smallest first holder of its runs."""
    for batch in batches:
        held = batch.column("runs")
        found = held.flatten()
        far = np.repeat(np.arange(len(held)), np.diff(held.offsets.to_numpy())) << 40
        begin, end = (far + found.field(name).to_numpy() for name in ("begin", "end"))
        first = found.field("first").to_numpy()
        # Both ends grow from run to run, so the runs over a stretch between two edges are neighbours.
        edges = np.unique(np.concatenate([begin, end]))
        low, high = np.searchsorted(end, edges[:-1], side="right"), np.searchsorted(begin, edges[:-1], side="right")
        covered = low < high
        low, high, begin, end = low[covered], high[covered], edges[:-1][covered], edges[1:][covered]
        least = np.minimum.reduceat(np.append(first, 0), np.column_stack([low, high]).ravel())[::2] if len(low) else first[:0]
        new = np.append(True, (begin[1:] != end[:-1]) | (least[1:] != least[:-1]))[: len(begin)]
        closing = np.append(new[1:], True)[: len(begin)]
        begin, end, least = begin[new], end[closing], least[new]
        # Cuts beside a passage vary, so some holders match a little further than the first one.
        short = np.ones(1, bool)
        while short.any():
            alone = np.append(True, begin[1:] != end[:-1])[: len(begin)] | np.append(begin[1:] != end[:-1], True)[: len(begin)]
            short = alone & (end - begin < RUN)
            begin, end, least = begin[~short], end[~short], least[~short]
        row = begin >> 40
        passages = pa.StructArray.from_arrays([pa.array(begin - (row << 40), pa.int32()), pa.array(end - (row << 40), pa.int32()), pa.array(least, pa.int64())], ["begin", "end", "first_doc_id"])
        offsets = np.searchsorted(row, np.arange(len(held) + 1))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("copy"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), passages)], ["doc_id", "copy", "passages"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The passages of each document that other documents hold too.

    Returns one row for each text (doc_id, text) with such a passage: doc_id,
    copy (a hash that tells texts of one doc_id apart; 0 if no doc_id repeats), passages (an array of
    begin and end in UTF-8 bytes, and first_doc_id, the smallest doc_id that holds
    this part) and n_repeated (bytes in them). What is repeated has at least 64
    bytes in one piece; where its first holder changes, a new passage begins.
    Shorter remainders at its ends are left out.
    Repeats within one doc_id do not count, and rows without a doc_id or text take
    no part.
    """
    texts = docs.where("doc_id is not null and text is not null").selectExpr("cast(doc_id as bigint) as doc_id", "text")
    # There are far more runs than texts, so a hash that nothing needs would cost a tenth of the shuffle.
    repeated = texts.groupBy("doc_id").count().where("count > 1")
    texts = texts.selectExpr("doc_id", f"{'0' if repeated.isEmpty() else 'hash(text)'} as copy", "text")
    found = texts.mapInArrow(_chunked, "doc_id long, copy int, begin int, size int, digest long")
    shared = found.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last").select("digest", "first")
    matched = found.join(shared, "digest").groupBy("doc_id", "copy").agg(F.sort_array(F.collect_set(F.struct("begin", F.expr("begin + size as end"), "first"))).alias("runs"))
    passages = matched.mapInArrow(_merged, "doc_id long, copy int, passages array<struct<begin:int,end:int,first_doc_id:bigint>>")
    return passages.selectExpr("*", "aggregate(passages, 0L, (n, r) -> n + r.end - r.begin) as n_repeated")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage cut from all texts but those of its smallest doc_id, so no text is lost."""
    found = repeated_passages(docs).selectExpr("doc_id as __doc", "copy as __copy", "filter(passages, r -> r.first_doc_id != doc_id) as __cut").where("size(__cut) > 0")
    between = "substr(encode(text, 'UTF-8'), 1 + if(i = 0, 0, __cut[i - 1].end), r.begin - if(i = 0, 0, __cut[i - 1].end))"
    before = f"decode(unhex(array_join(transform(__cut, (r, i) -> hex({between})), '')), 'UTF-8')"
    after = "decode(substr(encode(text, 'UTF-8'), 1 + element_at(__cut, -1).end), 'UTF-8')"
    joined = docs.join(found, F.expr("doc_id = __doc and __copy in (0, hash(text))"), "left")
    return joined.withColumn("text", F.expr(f"if(__cut is null, text, concat({before}, {after}))")).drop("__doc", "__copy", "__cut")


def documents_with_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share passages with others, and where the passages stand."""
    return repeated_passages(table(spark, root, "documents")).drop("copy")
