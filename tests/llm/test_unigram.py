"""Unigram encoding against the public library, with small vocabularies made up for the test."""

from __future__ import annotations

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerlens.llm.unigram import UnigramCodec

MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def made_up_model(seed: int) -> bytes:
    """Pieces over a few letters with scores in eighths, whose sums are exact in any precision. ``x`` stands in longer pieces only."""
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    draw = random.Random(seed)
    words = {"".join(draw.choices("abcdx", k=draw.randint(2, 6))) for _ in range(150)}
    words |= {MARK + w for w in draw.sample(sorted(words), 60)} | {MARK, MARK * 2, *"abcd.!", "a.", "é"}
    kinds = proto.SentencePiece
    pieces = [("<unk>", 0.0, kinds.UNKNOWN), ("<s>", 0.0, kinds.CONTROL), ("</s>", 0.0, kinds.CONTROL)]
    pieces += [(f"<0x{b:02X}>", 0.0, kinds.BYTE) for b in range(256)]
    pieces += [(w, -draw.randint(8, 120) / 8, kinds.NORMAL) for w in sorted(words)]
    for piece, score, kind in pieces:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.trainer_spec.byte_fallback = True
    proto.trainer_spec.vocab_size = len(pieces)
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    return proto.SerializeToString()


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_best_scores_are_those_of_the_library(seed):
    model, draw = made_up_model(seed), random.Random(seed + 10)
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), UnigramCodec(model)
    scores = [library.get_score(i) for i in range(library.get_piece_size())]
    texts = ["", " ", "   ", "a", "漢", "x", "abcd" * 500] + ["".join(draw.choices("aabbccddxx  .!é漢", k=draw.randint(1, 40))) for _ in range(1500)]
    equal = 0
    for text in texts:
        ids, expected = own.encode(text).tolist(), library.encode(text)
        # Several encodings may share the best score.
        assert sum(scores[i] for i in ids) == sum(scores[i] for i in expected)
        assert own.decode(own.encode(text)) == text
        equal += ids == expected
    assert equal > 0.99 * len(texts)


def test_texts_are_encoded_on_executors(spark):
    codec = UnigramCodec(made_up_model(4))
    rows = spark.createDataFrame([("abc dx",), ("",), (None,)], "text string").select("text", codec.coded(F.col("text")).alias("coded"))
    for row in rows.collect():
        assert row.coded.lossless and row.coded.piece_ids == codec.encode(row.text).tolist()
