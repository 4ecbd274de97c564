"""Token files: documents as token ids in ORC, in document order.

The text is dealt out by ranges of doc_id and tokenised where it lands, so each
file holds a stretch of the corpus in order. ORC packs the ids as runs of
integers; row indexes and Bloom filters on doc_id let a reader skip stripes, and
stripes are read in parallel. A document's place in the token stream is kept
relative to its file and made global on reading, from one number per file.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.llm.sentencepiece_codec import shipped
from tableprep.llm.shared import loaded, slices, table
from tableprep.session import scratch_path

VOCABULARY = "byte_bpe_50k.json"
END = 2
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space that the tokenizer's own split keeps apart from what follows; no token crosses these parts.
UNIT = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]")
#: Characters of units that a worker remembers before it forgets those it did not need for a while.
REMEMBERED = 4_000_000
LAYOUT = {
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


#: The letters that a byte-level vocabulary writes for bytes.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
LETTERS = dict(zip([b for b in range(256) if b not in PRINTED], range(256, 512)))
SPACE = chr(LETTERS[ord(" ")])
#: How the tokenizer splits ASCII text without further white space.
PIECE = re.compile("'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^ A-Za-z0-9]+")


class Encoder:
    """The tokenizers library behind a memory of parts already encoded."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.model, self.splitter = self.library.model, self.library.pre_tokenizer
        #: Names that the library reads as one token wherever they stand.
        self.added = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.units: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.coded: dict[str, bytes] = {}
        self.held = 0

    def pieces(self, unit: str) -> list[str]:
        """The parts of a unit that the model encodes one by one, as it spells them."""
        if unit.isascii() and unit.isprintable() and unit[-1] != " ":
            found = PIECE.findall(unit)
            if unit[0] == " ":
                found[0] = SPACE + found[0][1:]
            return found
        word, sign = (unit[:-1], [unit[-1]]) if unit[-1] in ".,:;!?" else (unit, [])
        if word.lstrip(" ").isalpha():
            return [word.encode().decode("latin-1").translate(LETTERS), *sign]
        return [piece for piece, _ in self.splitter.pre_tokenize_str(unit)]

    def learn(self, units: set[str]) -> None:
        """Encode new units. What was not needed for a while is forgotten."""
        if self.held > REMEMBERED:
            self.units, self.older, self.held, self.coded = {}, self.units, 0, {}
        known, older, coded, tokenize = self.units, self.older, self.coded, self.model.tokenize
        new = units - known.keys()
        self.held += sum(map(len, new))
        for unit in new:
            ids = older.get(unit)
            if ids is None:
                ids = b""
                # Many units differ in their signs alone and share their words.
                for piece in self.pieces(unit):
                    part = coded.get(piece)
                    if part is None:
                        part = coded[piece] = array("I", [token.id for token in tokenize(piece)]).tobytes()
                    ids += part
            known[unit] = ids

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        texts = [text or "" for text in texts]
        whole = {i for name in self.added for i, text in enumerate(texts) if name in text}
        if whole:
            rest = iter(self.encode([text for i, text in enumerate(texts) if i not in whole]))
            plain = self.library.encode
            return [array("I", plain(text, add_special_tokens=False).ids).tobytes() if i in whole else next(rest) for i, text in enumerate(texts)]
        split = [UNIT.findall(text) for text in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.units.__getitem__, units)) for units in split]


def _tokenised(where: Callable[[], str], end: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, before = loaded(Encoder, where()), TaskContext.get().partitionId(), 0
        closing = np.array([end], "<u4").tobytes()
        for batch in slices(batches):
            ids = [x + closing for x in coder.encode(batch.column("text").to_pylist())]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([part] * len(ids), pa.int32()), pa.array(before + ends[:-1], pa.int64()), tokens],
                ["doc_id", "part", "start", "token_ids"],
            )
            before += int(ends[-1])

    return run


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end: int = END) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to a new ORC folder, in order of doc_id.

    Null and empty texts hold the end id alone. Rows without a doc_id come
    first; rows that share one are ordered by text.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    tokens = ordered.mapInArrow(_tokenised(shipped(spark, vocabulary), end), "doc_id long, part int, start long, token_ids array<int>")
    tokens.write.options(**LAYOUT).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: doc_id, start (tokens of all documents before), token_ids."""
    rows = spark.read.schema("doc_id long, part int, start long, token_ids array<int>").orc(path)
    sizes = rows.groupBy("part").agg(F.max(F.col("start") + F.size("token_ids")).alias("n"))
    before = sizes.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    # One row for each file.
    return rows.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "token_ids")


def _summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("token_ids")
        ends = tokens.offsets.to_numpy()
        ids = memoryview(np.ascontiguousarray(tokens.values.to_numpy(), "<i4")).cast("B")
        sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def token_file_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Write every document to token files, then list place, length and checksum of each as read back."""
    path = scratch_path(spark, "tokens")
    write_tokens(table(spark, root, "documents"), path, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_tokens(spark, path).mapInArrow(_summed, "doc_id long, start long, n_tokens long, ids_crc32 long")
