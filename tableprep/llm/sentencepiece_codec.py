"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is a run of symbols, at first its characters. An agenda holds every
adjacent pair whose joined form is a piece, best score first and leftmost on
ties; the head is merged until the agenda is empty. Pieces never continue over
a space, so a text is encoded one space-led unit at a time, and each worker
remembers the units it has seen. The new units of an Arrow batch work off their
agendas side by side as arrays, and the outcome is checked against the sentencepiece
library.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tableprep.llm.shared import loaded, slices, table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Characters of units that a worker remembers before it forgets those it did not need for a while.
REMEMBERED = 2_500_000
#: Bytes of text that are encoded at a time; each of its words takes some 100 bytes meanwhile.
TEXT_BYTES = 1 << 19
#: Characters up to which units are merged side by side, one pair of each at a time. Longer ones keep a heap each.
SHORT = 32
NEVER = np.iinfo(np.int32).max


class Codec:
    """Encoder over the pieces and scores of a model file; one that only gives ids (not ``spells``) remembers less."""

    def __init__(self, path: str, spells: bool = True):
        self.spells = spells
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        reserved = (self.library.IsControl, self.library.IsUnknown, self.library.IsByte)
        names = {i: self.library.id_to_piece(i) for i in range(size) if not any(kind(i) for kind in reserved)}
        if any(SPACE in name.strip(SPACE) or name.rstrip(SPACE) not in ("", name) for name in names.values()):
            raise ValueError("pieces that continue over a space are not supported")
        self.ids = {name: i for i, name in names.items()}
        self.rank = {name: -self.library.get_score(i) for i, name in names.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.decimal = [str(i) for i in range(size)]
        self.pairs()
        #: For each unit its ids as bytes; with ``spells`` also as decimal numbers, and the text they stand for.
        self.seen: dict[str, bytes | tuple[bytes, str, str]] = {}
        self.older: dict[str, bytes | tuple[bytes, str, str]] = {}
        self.held = 0

    def pairs(self) -> None:
        """Tables of which symbols a character is, and of what two symbols join to and how soon."""
        self.symbol = np.full(0x110000, -1, np.int64)
        for name, i in self.ids.items():
            if len(name) == 1:
                self.symbol[ord(name)] = i
        order = {score: place for place, score in enumerate(sorted(set(self.rank.values())))}
        rows = sorted(
            (self.ids[name[:k]] << 32 | self.ids[name[k:]], order[self.rank[name]], i)
            for name, i in self.ids.items() for k in range(1, len(name)) if name[:k] in self.ids and name[k:] in self.ids
        )
        self.pair, self.soon, self.joint = np.array([*rows, (1 << 62, NEVER, 0)], np.int64).T

    def agenda(self, left: np.ndarray, right: np.ndarray, together: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """When each pair of neighbours is due (NEVER if it is no piece), and what it joins to."""
        wanted = left << 32 | right
        at = np.searchsorted(self.pair, wanted)
        return np.where(together & (self.pair[at] == wanted), self.soon[at], NEVER), self.joint[at]

    def merge_all(self, units: list[str]) -> list[list[int]]:
        """The ids of many units; each round merges the best pair of every unit."""
        size = np.array([len(unit) for unit in units])
        symbol = self.symbol[np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)]
        unit = np.repeat(np.arange(len(units)), size)
        plain = (size <= SHORT) & (np.bincount(unit[symbol < 0], minlength=len(units)) == 0)
        symbol, unit = symbol[plain[unit]], unit[plain[unit]]
        rest: list[tuple[np.ndarray, np.ndarray]] = []
        due, joint = self.agenda(symbol, np.append(symbol[1:], 0), np.append(unit[1:] == unit[:-1], False)[: len(unit)])
        while len(unit):
            first = np.flatnonzero(np.diff(unit, prepend=-1))
            length = np.diff(np.append(first, len(unit)))
            best = np.minimum.reduceat(due, first)
            # Units whose agenda is empty are done.
            going = np.repeat(best != NEVER, length)
            rest.append((unit[~going], symbol[~going]))
            best = np.repeat(best, length)[going]
            unit, symbol, due, joint = unit[going], symbol[going], due[going], joint[going]
            at = np.flatnonzero(due == best)
            at = at[np.diff(unit[at], prepend=-1) != 0]
            symbol[at] = joint[at]
            kept = np.ones(len(unit), bool)
            kept[at + 1] = False
            unit, symbol, due, joint = unit[kept], symbol[kept], due[kept], joint[kept]
            at -= np.arange(len(at))
            new = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(new + 1, len(unit) - 1)
            due[new], joint[new] = self.agenda(symbol[new], symbol[after], (after > new) & (unit[after] == unit[new]))
        unit, symbol = (np.concatenate(x) for x in zip(*rest)) if rest else (unit, symbol)
        order = np.argsort(unit, kind="stable")
        ends = np.cumsum(np.bincount(unit, minlength=len(units))).tolist()
        ids = symbol[order].tolist()
        return [ids[a:b] if fast else self.merge(text) for text, fast, a, b in zip(units, plain.tolist(), [0, *ends], ends)]

    def merge(self, unit: str) -> list[int]:
        """The ids of one unit, whose agenda is a heap."""
        rank = self.rank
        symbols = list(unit)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        agenda = [(rank[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in rank]
        heapq.heapify(agenda)
        while agenda:
            _, left, joined = heapq.heappop(agenda)
            right = after[left]
            # The pair is gone when either symbol was merged since.
            if not symbols[left] or right == len(symbols) or symbols[left] + symbols[right] != joined:
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
                pair = joined + symbols[after[left]]
                if pair in rank:
                    heapq.heappush(agenda, (rank[pair], left, pair))
            if before[left] >= 0:
                pair = symbols[before[left]] + joined
                if pair in rank:
                    heapq.heappush(agenda, (rank[pair], before[left], pair))
        ids: list[int] = []
        for symbol in symbols:
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            elif symbol:
                ids.extend(self.bytes[b] for b in symbol.encode())
        return ids

    def learn(self, units: set[str]) -> None:
        """Encode new units and compare each with the library's encoding."""
        if self.held > REMEMBERED:
            self.seen, self.older, self.held = {}, self.seen, 0
        new = units - self.seen.keys()
        self.seen.update((unit, self.older[unit]) for unit in new & self.older.keys())
        self.held += sum(map(len, new))
        new = list(new - self.seen.keys())
        if not new:
            return
        coded = self.merge_all(new)
        expected = self.library.encode([unit[1:].replace(SPACE, " ") for unit in new], num_threads=1)
        texts = self.library.decode(coded, num_threads=1) if self.spells else [""] * len(new)
        for unit, ids, other, text in zip(new, coded, expected, texts):
            if ids != other and unit != SPACE:  # a lone space sign is no text of its own to the library
                raise ValueError(f"the agenda and the library differ on {unit!r}: {ids} and {other}")
            packed = array("i", ids).tobytes()
            self.seen[unit] = (packed, ",".join([self.decimal[i] for i in ids]), text) if self.spells else packed

    def units(self, text: str) -> list[str]:
        """The space-led parts of a text, each beginning with the sign for a space."""
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        if SPACE * 2 in text or text[-1] == SPACE:
            return UNIT.findall(text)
        return [SPACE + word for word in text[1:].split(SPACE)]

    def known(self, texts: list[str | None]) -> Iterator[list[bytes | tuple[bytes, str, str]]]:
        """For each text what is known of its units, in order."""
        split = [self.units(text or "") for text in texts]
        self.learn(set(chain.from_iterable(split)))
        return (list(map(self.seen.__getitem__, units)) for units in split)

    def packed(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        return [b"".join([ids for ids, _, _ in units] if self.spells else units) for units in self.known(texts)]

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """The ids of each text."""
        return [np.frombuffer(ids, np.int32).tolist() for ids in self.packed(texts)]

    def spelled(self, texts: list[str | None]) -> list[tuple[str, str]]:
        """For each text its ids as decimal numbers joined by commas, and the text decoded from them.

        Decoding drops the space that leads a text, so the units' texts are joined by one.
        """
        out = []
        for units in self.known(texts):
            _, numbers, words = zip(*units) if units else ((), (), ())
            out.append((",".join(numbers), " ".join(words)))
        return out


def shipped(spark: SparkSession, path: str) -> Callable[[], str]:
    """Send a vocabulary file to every worker; the result finds it there."""
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)
    return lambda: SparkFiles.get(name)


def _coded(where: Callable[[], str], digest: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = loaded(Codec, where(), digest)
        for part in slices(batches, limit=TEXT_BYTES):
            texts = part.column("text").to_pylist()
            if digest:
                coded = coder.spelled(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").cast(pa.int64()),
                        pa.array([numbers.count(",") + (numbers != "") for numbers, _ in coded], pa.int64()),
                        pa.array([hashlib.sha256(numbers.encode()).hexdigest() for numbers, _ in coded]),
                        pa.array([hashlib.sha256(text.encode()).hexdigest() for _, text in coded]),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )
            else:
                coded = coder.packed(texts)
                ends = np.cumsum([0, *map(len, coded)]) // 4
                yield part.append_column("token_ids", pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(coded), np.int32)))

    return run


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with token_ids, the ids of each whole text without begin or end ids.

    Null and empty texts give no ids. Characters outside the vocabulary become
    byte pieces. A column named token_ids is replaced.
    """
    docs = docs.drop("token_ids")
    where = shipped(docs.sparkSession, model)
    return docs.mapInArrow(_coded(where, False), docs.selectExpr("*", "cast(null as array<int>) as token_ids").schema)


def decoded(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with decoded_text, what the ids in token_ids stand for; null ids give an empty text."""
    docs = docs.drop("decoded_text")
    where = shipped(docs.sparkSession, model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = loaded(Codec, where(), False).library
        for batch in batches:
            yield batch.append_column("decoded_text", pa.array([library.decode(x) if x else "" for x in batch.column("token_ids").to_pylist()], pa.string()))

    return docs.mapInArrow(run, docs.selectExpr("*", "'' as decoded_text").schema)


def piece_digests(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    where = shipped(spark, model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    docs = table(spark, root, "documents").select("doc_id", "text")
    return docs.mapInArrow(_coded(where, True), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
