"""SentencePiece encoding and decoding with an automaton over the pieces.

One pass of an Aho-Corasick automaton over a text lists, at each character, the
pieces that end there. Byte-pair models are defined by merging, which the highest
sum of piece scores doesn't reproduce. So the pass keeps, at each position, the
one piece that merging allows there; the path back from the end is the encoding.

Pieces hold a word mark only at their start, so words are encoded once and
remembered.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.merges import MergeTables
from ledgerlens.llm.resources import read_resource

MARK = "\N{LOWER ONE EIGHTH BLOCK}"
#: A space after another character always starts a new word.
BREAK = re.compile(rf" (?<=[^ {MARK}] )")
SIGNS = ".,;:!?#*$%&"
#: Words whose pieces a worker remembers before it starts over.
CACHED_WORDS = 500_000


class PieceCodec:
    """Encodes texts into piece ids and back, for models that don't normalise and mark the text's start."""

    def __init__(self, model: bytes):
        self.model = model
        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(known.get_piece_size())
        special = {i for i in ids if known.is_control(i) or known.is_unknown(i) or known.is_byte(i) or known.is_unused(i)}
        pieces = {known.id_to_piece(i): i for i in ids if i not in special}
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("the model has pieces that reach over several words")
        scores = {p: known.get_score(i) for p, i in pieces.items()}
        self.bytes = [known.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = [b""] * len(ids)
        for piece, i in pieces.items():
            self.texts[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(self.bytes):
            self.texts[i] = bytes([b])
        self.characters = {p for p in pieces if len(p) == 1}
        self.unknown = re.compile(f"([^{re.escape(''.join(sorted(self.characters)))}])")
        tokens = list(pieces)
        self.ids = list(pieces.values())
        self.tables = MergeTables(tokens, lambda a, b: None if (s := scores.get(a + b)) is None else -s)
        self.joined = {a + b for p in pieces for a, b in zip(p, p[1:])}
        self.words: dict[str, bytes] = {}
        self.signs: dict[str, bytes] = {}

    def __reduce__(self):
        return PieceCodec, (self.model,)

    def _encode_word(self, word: str) -> bytes:
        """Piece ids of a word. Signs after it stand apart if no piece joins them to its last letter."""
        stem = word.rstrip(SIGNS)
        if not stem or stem[-1] == " " or len(stem) == len(word) or word[len(stem) - 1 : len(stem) + 1] in self.joined:
            return self._encode(MARK + word.replace(" ", MARK))
        if stem not in self.words:
            self.words[stem] = self._encode(MARK + stem.replace(" ", MARK))
        signs = word[len(stem) :]
        if signs not in self.signs:
            self.signs[signs] = self._encode(signs)
        return self.words[stem] + self.signs[signs]

    def _encode(self, marked: str) -> bytes:
        """Piece ids of a text with word marks; characters without a piece fall back to their bytes."""
        found: list[int] = []
        for i, part in enumerate(self.unknown.split(marked)):
            if i % 2:
                found += (self.bytes[b] for b in part.encode("utf-8", "surrogatepass"))
            elif part:
                found += (self.ids[n] for n in self.tables.encode(part))
        return array("i", found).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a whole text."""
        if not text:
            return np.zeros(0, np.int32)
        words = BREAK.split(text)
        if new := {*words}.difference(self.words):
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
                new = {*words}
            for word in new:
                self.words[word] = self._encode_word(word)
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that marks its start."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")

    def encoded(self, text: Column) -> Column:
        """Piece ids of each whole text as an array column; a missing text has none."""
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.pandas_udf("array<int>")
        def ids(batch: pd.Series) -> pd.Series:
            return pd.Series([*map(shared.value.encode, batch)], dtype=object)

        return ids(text)

    def coded(self, text: Column) -> Column:
        """A struct for each whole text: ``piece_ids``, and ``lossless``, whether decoding them gives the text again."""
        shared = SparkSession.active().sparkContext.broadcast(self)

        # Arrow arrays throughout: as Python numbers, a batch's ids would take ten times the memory.
        @F.arrow_udf("piece_ids array<int>, lossless boolean")
        def both(batch: pa.Array) -> pa.Array:
            codec = shared.value
            ids, lossless = [np.zeros(0, np.int32)], []
            for text in batch:
                text = text.as_py()
                ids.append(codec.encode(text))
                lossless.append(codec.decode(ids[-1]) == (text or ""))
            ends = np.cumsum([len(i) for i in ids], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            return pa.StructArray.from_arrays([lists, pa.array(lossless, pa.bool_())], ["piece_ids", "lossless"])

        return both(text)

    def decoded(self, ids: Column) -> Column:
        """The text of each array of piece ids."""
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.pandas_udf("string")
        def texts(batch: pd.Series) -> pd.Series:
            return pd.Series([*map(shared.value.decode, batch)], dtype=object)

        return texts(ids)


def with_pieces(documents: DataFrame, codec: PieceCodec, text: str = "text") -> DataFrame:
    """``documents`` with piece_ids, n_pieces and lossless: whether decoding the ids gives the text again.

    A column of one of these names is replaced. A missing text counts as an
    empty one: no pieces, lossless.
    """
    coded = documents.withColumn("__coded", codec.coded(F.col(text)))
    return coded.withColumns(
        {
            "piece_ids": F.col("__coded.piece_ids"),
            "n_pieces": F.size("__coded.piece_ids").cast("long"),
            "lossless": F.col("__coded.lossless"),
        }
    ).drop("__coded")


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding them: doc_id, n_pieces, piece_ids, lossless."""
    codec = PieceCodec(read_resource("piece_bpe_32k.model", tokenizers))
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_pieces(documents, codec).select("doc_id", "n_pieces", "piece_ids", "lossless")
