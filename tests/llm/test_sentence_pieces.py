"""Piece ids against the sentencepiece library, and exact round trips."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from growthkit.llm.sentence_pieces import MODEL_FILE, PieceModel, decode_documents, decode_ids, encode_documents, encode_texts

PARTS = ["a", "b", "é", "the", "ing", " ", "  ", "\n", "▁", "ﬁ", "Ａ", "12", "aa", "<s>", "\t", "日本", "=", "\x00"]


def odd_texts() -> list[str | None]:
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(3000)]
    return ["", None, " ", "   x", " " * 50, "a" * 5000, "ab cd " * 20_000, *texts]


def unigram_model() -> bytes:
    """A model with a few made-up pieces and scores."""
    proto = sentencepiece_model_pb2.ModelProto()
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    proto.pieces.add(piece="<unk>", score=0, type=kinds.UNKNOWN)
    for b in range(256):
        proto.pieces.add(piece=f"<0x{b:02X}>", score=0, type=kinds.BYTE)
    scored = {"▁": -2.1, "a": -3.2, "b": -3.7, "ab": -5.3, "▁a": -4.4, "the": -4.6, "t": -5.9, "h": -6.1, "e": -4.1, "in": -3.3, "ing": -5.2, "g": -2.3, "i": -4.9, "n": -5.4, "▁the": -6.3}
    for piece, score in scored.items():
        proto.pieces.add(piece=piece, score=score, type=kinds.NORMAL)
    proto.trainer_spec.model_type = 1
    proto.trainer_spec.byte_fallback = True
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    return proto.SerializeToString()


def byte_pair_model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


@pytest.mark.parametrize("content", [byte_pair_model, unigram_model])
def test_ids_equal_the_library(content):
    texts = odd_texts()
    library = sentencepiece.SentencePieceProcessor(model_proto=content())
    got = encode_texts(PieceModel(content()), pa.array(texts, pa.string())).to_pylist()
    assert got == library.encode([t or "" for t in texts])


def test_decoding_gives_the_text_back():
    texts = [(t or "").replace("▁", " ") for t in odd_texts()]
    model = PieceModel(byte_pair_model())
    assert decode_ids(model, encode_texts(model, pa.array(texts))).to_pylist() == texts


def test_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "Hi  there", "x"), (1, "Hi  there", "x"), (None, None, None)], "doc_id long, text string, piece_ids string")
    encoded = encode_documents(docs, check=True)
    assert encoded.columns == ["doc_id", "text", "piece_ids", "restored"]
    assert all(r.restored for r in encoded.collect())
    decoded = decode_documents(encoded.drop("text", "restored"))
    assert sorted(r.text for r in decoded.collect()) == ["", "Hi  there", "Hi  there"]
    assert encode_documents(docs.where("false")).count() == 0
    marked = spark.createDataFrame([("a▁b",), ("a b",)], "text string")
    assert {r.text: r.restored for r in encode_documents(marked, check=True).collect()} == {"a▁b": False, "a b": True}
