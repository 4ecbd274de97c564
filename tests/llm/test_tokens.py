"""Encoders against their libraries, and token files against a plain running sum."""

import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tableprep.llm.sentencepiece_codec import MODEL, Codec, decoded, encoded, piece_digests
from tableprep.llm.token_files import VOCABULARY, Encoder, read_tokens, write_tokens

#: Invented texts with unusual spacing, scripts and signs.
ODD = [
    "", None, " ", "   ", "\n", "a", " a", "a ", "a  b", "a   b\n", "\n\n a", "a \n b", "a\t b", "x y 　z", "don't WE'LL 'tis", "▁a ▁▁b",
    "12345 6,7.8", "日本語のテキスト です", "Приве́т мир", "🙂🙂 👩‍👩‍👧 ok", "ﬁ Å é", "<s> </s> <|endoftext|> <unk> <0x41>", "\x00\x01 \x1c\x1d y", "a" * 5000, " " * 3000 + "b", "=== --- !!!!", "\r\n\r\n x",
]


def texts(seed=1, n=300):
    rng = random.Random(seed)
    alphabet = list("aeio tnsr  \n.,'!é日Ж🙂0_") + ["the ", "ing ", " of", "tion", "  "]
    return ODD + ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(n)]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_agenda_matches_library():
    library = SentencePieceProcessor(model_file=path(MODEL))
    got = Codec(path(MODEL)).encode(texts())
    assert got == [library.encode(text or "") for text in texts()]
    spelled = Codec(path(MODEL)).spelled(texts())
    assert spelled == [(",".join(map(str, ids)), library.decode(ids) if ids else "") for ids in got]


def test_parts_match_whole_texts():
    library = Tokenizer.from_file(path(VOCABULARY))
    got = Encoder(path(VOCABULARY)).encode(texts())
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [library.encode(text or "", add_special_tokens=False).ids for text in texts()]


def test_pieces_round_trip(spark):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts(2, 20))], "doc_id long, text string, token_ids int")
    library = SentencePieceProcessor(model_file=path(MODEL))
    for row in decoded(encoded(docs, path(MODEL)), path(MODEL)).collect():
        assert row.decoded_text == library.decode(library.encode(row.text or ""))
    assert encoded(docs.limit(0), path(MODEL)).count() == 0


@pytest.mark.parametrize("rows", [0, 40])
def test_token_files_keep_order_and_ids(spark, tmp_path, rows):
    docs = [(i % 30, text) for i, text in enumerate(texts(3, 13))][:rows]
    write_tokens(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), str(tmp_path / "tokens"), path(VOCABULARY))
    got = sorted(map(tuple, read_tokens(spark, str(tmp_path / "tokens")).collect()), key=lambda r: r[1])
    library, before = Encoder(path(VOCABULARY)), 0
    assert [r[0] for r in got] == sorted(doc for doc, _ in docs)
    for doc, start, ids in got:
        assert start == before and ids[-1] == 2
        before += len(ids)
    plain = sorted((doc, zlib.crc32(library.encode([text])[0] + b"\2\0\0\0")) for doc, text in docs)
    assert sorted((doc, zlib.crc32(np.array(ids, "<u4").tobytes())) for doc, _, ids in got) == plain


def test_digests_cover_every_document(spark, odd):
    assert piece_digests(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
