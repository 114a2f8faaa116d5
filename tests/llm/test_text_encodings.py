"""Token counts and pieces against the public libraries that define them."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from ledgerlens.llm.pieces import PieceCodec, with_pieces
from ledgerlens.llm.resources import read_resource
from ledgerlens.llm.token_counts import PrefixTokenizer

# Made-up scraps that tokenizers split in unusual ways.
SCRAPS = ["a", "th", "ing", "The", " ", "  ", "\n", "\t", "'", "'ll", "'re", "!", "--", "é", "漢", "😀", "12", "<|endoftext|>", "<|end"]
SCRAPS += ["\x85", "\xa0", "\x1c", "\N{LOWER ONE EIGHTH BLOCK}", "　", "ß", "(", "\r\n", "<s>", "<0x0A>", "aaaaa", "hello", "###"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    return ["", " ", "x" * 5000, *("".join(draw.choices(SCRAPS, k=draw.randint(0, 14))) for _ in range(1500))]


def test_every_prefix_has_the_library_token_count(texts):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = PrefixTokenizer(read_resource("byte_bpe_50k.json").decode())
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    assert [own.measure(t, 512)[0] for t in texts] == [*map(count, texts)]
    for text in texts[3:300]:
        counts = [count(text[:k]) for k in range(len(text) + 1)]
        assert own.prefix_counts(text) == counts
        for limit in (1, 4):
            assert own.measure(text, limit)[1] == max(k for k, n in enumerate(counts) if n <= limit)
    assert own.measure(None, 512) == (0, 0)


def test_pieces_are_the_library_pieces_and_decode_to_the_text(texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=read_resource("piece_bpe_32k.model"))
    own = PieceCodec(read_resource("piece_bpe_32k.model"))
    for text in texts:
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text)
        assert own.decode(ids) == text.replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
    assert own.decode(np.zeros(0, np.int32)) == ""


def test_encoding_keeps_other_columns_and_replaces_its_own(spark):
    rows = spark.createDataFrame([(1, "two words", "x"), (2, None, "y"), (3, "", None)], "doc_id long, text string, n_pieces string")
    found = {r.doc_id: r for r in with_pieces(rows, PieceCodec(read_resource("piece_bpe_32k.model"))).collect()}
    assert found[1].n_pieces == 2 and found[2].piece_ids == found[3].piece_ids == []
    assert all(r.lossless for r in found.values()) and found[2].text is None
