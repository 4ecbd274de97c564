"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
to one vector: the product of their letter vectors, each rotated by its place.
The sum of a text's vectors is its profile, the sum over the texts of a language
its prototype. A text gets the language whose prototype lies at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.shared import loaded, mixed, slices, table

DIMENSIONS = 1024
#: Letters share this many vectors; slot 0 stands for everything between words.
SLOTS = 4096
GRAMS_AT_ONCE = 8192
UNKNOWN = "und"
#: Texts less similar than this to every language are no language; chance gives 0.03 with this many dimensions.
LEAST_SCORE = 0.1
#: Each letter is the middle of one triple. Texts with fewer than SHORT letters cannot be judged; up to LONG the limit grows with them.
SHORT, LONG = 8, 25


def letters() -> tuple[np.ndarray, list[np.ndarray]]:
    """The slot of every code point (0 for what is no letter), and the vectors of all slots for each of three places."""
    slot = np.zeros(0x110000, np.int16)
    for code in range(0x110000):
        if chr(code).isalpha():
            slot[code] = 1 + ord(chr(code).lower()[0]) % (SLOTS - 1)
    bits = mixed(np.arange(SLOTS * DIMENSIONS // 64, dtype=np.uint64) + np.uint64(1))
    vectors = np.unpackbits(bits.view(np.uint8)).reshape(SLOTS, DIMENSIONS).astype(np.int8) * 2 - 1
    return slot, [np.roll(vectors, place, axis=1) for place in range(3)]


def profiles(texts: list[str | None]) -> np.ndarray:
    """One row for each text: the sum of its letter triples' vectors; all zero without letters."""
    slot, places = loaded(letters)
    rows = len(texts)
    length = np.array([len(text or "") + 2 for text in texts])
    codes = np.frombuffer(" ".join([f" {text or ''}" for text in texts]).encode("utf-32-le", "surrogatepass"), "<u4")
    found = np.append(slot[codes], 0)
    row = np.repeat(np.arange(rows), length)
    # Whatever stands between two words counts as one gap.
    kept = (found != 0) | np.append(True, (found[:-1] != 0) | (row[1:] != row[:-1]))
    found, row = found[kept].astype(np.int64), row[kept]
    whole = (row[2:] == row[:-2]) & (found[1:-1] != 0)
    alphabet, compact = np.unique(found, return_inverse=True)
    size = len(alphabet)
    grams = ((compact[:-2] * size + compact[1:-1]) * size + compact[2:])[whole]
    row = row[:-2][whole]
    if size**3 <= 1 << 22:
        used = np.flatnonzero(np.bincount(grams, minlength=1))
        number = np.zeros(size**3, np.int64)
        number[used] = np.arange(len(used))
        grams = number[grams]
    else:
        used, grams = np.unique(grams, return_inverse=True)
    out = np.zeros((rows, DIMENSIONS), np.float32)
    for low in range(0, len(used), GRAMS_AT_ONCE):
        some = used[low : low + GRAMS_AT_ONCE]
        first, second, third = (alphabet[x] for x in (some // size**2, some // size % size, some % size))
        bound = (places[0][first] * places[1][second] * places[2][third]).astype(np.float32)
        here = (grams >= low) & (grams < low + len(some))
        at, which = row[here], grams[here] - low
        for top in range(0, rows, 256):
            a, b = np.searchsorted(at, (top, top + 256))
            n = min(256, rows - top)
            counts = np.bincount((at[a:b] - top) * len(some) + which[a:b], minlength=n * len(some)).reshape(n, len(some))
            out[top : top + n] += counts.astype(np.float32) @ bound
    return out


def _bundled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for part in slices(batches):
        found = profiles(part.column("text").to_pylist()).astype(np.float64)
        names = np.array(part.column("lang").to_pylist(), object)
        for name in set(names.tolist()):
            total[name] = total.get(name, 0) + found[names == name].sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.list_(pa.float64()))], ["lang", "profile"])


def learn(docs: DataFrame) -> dict[str, np.ndarray]:
    """The prototype of each non-null ``lang``, from all texts of ``docs`` (text, lang)."""
    sums = docs.where("lang is not null and text is not null").select("text", "lang").mapInArrow(_bundled, "lang string, profile array<double>")
    parts = sums.select("lang", F.posexplode("profile").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    out: dict[str, np.ndarray] = {}
    for lang, place, value in parts.collect():  # one number for each language and dimension
        out.setdefault(lang, np.zeros(DIMENSIONS))[place] = value
    return {lang: vector for lang, vector in sorted(out.items()) if vector.any()}


def _named(names: list[str], prototypes: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = profiles(part.column("text").to_pylist())
            size = np.linalg.norm(found, axis=1)
            near = found @ prototypes.T / np.maximum(size, 1e-9)[:, None]
            best = near.argmax(axis=1)
            score = np.where(size > 0, near.max(axis=1), 0).clip(0, 1)
            langs = [names[i] if known else UNKNOWN for i, known in zip(best, size > 0)]
            yield part.append_column("__lang", pa.array(langs, pa.string())).append_column("__score", pa.array(score.astype(np.float64)))

    return run


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with __lang, the nearest language, and __score, the cosine to it between 0 and 1.

    Only ``text`` is looked at. Null texts and texts without a letter are
    ``und`` with score 0, as is everything when no language was learned. Equally
    near languages: the first by name.
    """
    if not prototypes:
        return docs.selectExpr("*", f"'{UNKNOWN}' as __lang", "0D as __score")
    vectors = np.stack([v / np.linalg.norm(v) for v in prototypes.values()]).astype(np.float32)
    return docs.mapInArrow(_named(list(prototypes), vectors), docs.selectExpr("*", "'' as __lang", "0D as __score").schema)


def in_known_language(docs: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without the rows that resemble none of the languages named in their own ``lang`` column.

    The fewer letters a text has, the less it must resemble one, and very short
    texts stay. Texts without a letter go. If no row names a language, all stay.
    """
    prototypes = learn(docs)
    if not prototypes:
        return docs
    count = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    limit = F.when(count < SHORT, 0).otherwise(least * F.least(count / LONG, F.lit(1)))
    known = (F.col("__lang") != UNKNOWN) & ((F.col("__score") >= least) | (F.col("__score") >= limit))
    return identify(docs, prototypes).where(known).drop("__lang", "__score")


def held_out() -> Column:
    """Whether a document is kept from learning: a fixed quarter by doc_id. Rows without one are learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("__lang").alias("lang_pred"), F.col("__score").alias("score"))
