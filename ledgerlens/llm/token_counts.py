"""Exact byte-pair token counts at every prefix of a text, by dynamic programming.

The encoding of a prefix ends in exactly one token that may follow the last
token of the prefix before it: of two neighbours, merging their joined text
must give the same two tokens again. So one pass finds, for every prefix, its
last token and its token count, and questions such as "how many tokens does
this text have" or "how much of it fits into 512 tokens" need no re-encoding.

Merges never cross the borders of the words that the tokenizer splits a text
into, so tables are made once for each distinct word and remembered.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from itertools import accumulate

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.merges import MergeTables
from ledgerlens.llm.resources import read_resource

_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level tokenizers split a text before merging.
PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACES}\p{{L}}\p{{N}}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
#: A space between two other characters always starts a new piece.
BREAK = re.compile(r" (?<=\S )(?=\S)")
WHITE = regex.compile(rf"[{_SPACES}]{{2,}}")
SIGNS = ".,;:!?#*$%&"
CONTRACTIONS = ("'re", "'ve", "'ll")
#: Words whose token counts a worker remembers before it starts over.
CACHED_WORDS = 1_000_000


def byte_alphabet() -> dict[str, str]:
    """The printable stand-ins by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class PrefixTokenizer:
    """Token counts of texts and of all their prefixes for one byte-pair vocabulary."""

    def __init__(self, definition: str):
        """definition: the JSON text that describes the tokenizer."""
        self.definition = definition
        described = json.loads(definition)
        # Bytes are written as the characters of the same numbers.
        alphabet = str.maketrans(byte_alphabet())
        pairs = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        merges = {(a.translate(alphabet), b.translate(alphabet)): rank for rank, (a, b) in enumerate(pairs)}
        tokens = dict.fromkeys([*map(chr, range(256)), *(a + b for a, b in merges)])
        self.tables = MergeTables(list(tokens), lambda a, b: merges.get((a, b)))
        special = sorted((t["content"] for t in described.get("added_tokens") or []), key=len, reverse=True)
        self.marks = re.compile("|".join(map(re.escape, special))) if special else None
        self.counts: dict[str, int] = {}
        self.signs: dict[str, int] = {}

    def __reduce__(self):
        return PrefixTokenizer, (self.definition,)

    def _characters(self, piece: str) -> list[int]:
        """Tokens of each prefix of one piece, by characters."""
        counts = self.tables.prefixes(piece.encode("utf-8", "surrogatepass").decode("latin-1"))
        if len(counts) == len(piece) + 1:
            return counts
        ends = accumulate((len(c.encode("utf-8", "surrogatepass")) for c in piece), initial=0)
        return [counts[end] for end in ends]

    def _plain(self, text: str) -> list[int]:
        """Tokens of each prefix of a text without special strings."""
        counts, total, begun = [0], 0, {}
        for piece in PIECE.findall(text):
            begun[len(counts) - 1] = total
            table = self._characters(piece)
            counts += [total + n for n in table[1:]]
            if len(piece) == 3 and piece in CONTRACTIONS:
                counts[-2] = total + 2  # cut off after its first letter, it splits
            total += table[-1]
        # A prefix that ends in white space has all of it in one piece.
        for run in WHITE.finditer(text):
            table = self._characters(run.group())
            counts[run.start() + 1 : run.end() + 1] = [begun[run.start()] + n for n in table[1:]]
        return counts

    def prefix_counts(self, text: str) -> list[int]:
        """Tokens of ``text[:k]`` for every k from 0 to the text's length, as if each were encoded alone."""
        counts, at = [0], 0
        for mark in [*(self.marks.finditer(text) if self.marks else ()), None]:
            # Cut off before its last character, a special string is ordinary text.
            part = text[at : mark.end() - 1 if mark else len(text)]
            head, *rest = BREAK.split(part)
            for chunk in [head, *(" " + word for word in rest)]:
                counts += [counts[-1] + n for n in self._plain(chunk)[1:]]
            if mark:
                counts.append(counts[mark.start()] + 1)
                at = mark.end()
        return counts

    def _word(self, word: str) -> int:
        """Tokens of a space and a word. Signs after letters are a piece of their own."""
        letters = word.rstrip(SIGNS)
        if not letters.isalpha():
            return self._plain(" " + word)[-1]
        count = self.counts.get(letters)
        if count is None:
            count = self.counts[letters] = self.tables.count(f" {letters}".encode().decode("latin-1"))
        if len(letters) < len(word):
            signs = word[len(letters) :]
            if signs not in self.signs:
                self.signs[signs] = self._characters(signs)[-1]
            count += self.signs[signs]
        return count

    def measure(self, text: str | None, limit: int) -> tuple[int, int]:
        """The text's token count, and the length of its longest prefix of at most ``limit`` tokens."""
        if not text:
            return 0, 0
        if self.marks and self.marks.search(text):
            counts = self.prefix_counts(text)
            return counts[-1], max(k for k, n in enumerate(counts) if n <= limit)
        head, *words = BREAK.split(text)
        known = self.counts
        try:
            sizes = [*map(known.__getitem__, words)]
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            for word in {*words}.difference(known):
                known[word] = self._word(word)
            sizes = [*map(known.__getitem__, words)]
        ends = [*accumulate(sizes, initial=self._plain(head)[-1])]
        if ends[-1] <= limit:
            return ends[-1], len(text)
        # The word in which the limit is reached; every prefix of a later one is over it.
        at = bisect_left(ends, limit)
        before, chunk = (ends[at - 1], " " + words[at - 1]) if at else (0, head)
        fits = max(k for k, n in enumerate(self._plain(chunk)) if before + n <= limit)
        return ends[-1], fits + (len(head) + sum(map(len, words[: at - 1])) + at - 1 if at else 0)

    def count(self, text: Column, limit: int) -> Column:
        """A struct for each whole text: ``n_tokens`` and ``fits``, the characters of its longest prefix within the limit."""
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.pandas_udf("n_tokens long, fits long")
        def counted(batch: pd.Series) -> pd.DataFrame:
            measure = shared.value.measure
            return pd.DataFrame([measure(t, limit) for t in batch], columns=["n_tokens", "fits"])

        return counted(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens, and how much of it a model with a token limit could read.

    One row for each document: doc_id, n_bytes (UTF-8), n_tokens, over_limit
    (more tokens than ``limit``) and fits_chars, the length of the longest
    prefix within the limit. A missing text counts as an empty one.
    """
    tokenizer = PrefixTokenizer(read_resource("byte_bpe_50k.json", tokenizers).decode())
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokenizer.count(F.col("text"), limit).alias("tokens"),
    )
    return counted.select(
        "doc_id",
        "n_bytes",
        F.col("tokens.n_tokens").alias("n_tokens"),
        (F.col("tokens.n_tokens") > limit).alias("over_limit"),
        F.col("tokens.fits").alias("fits_chars"),
    )
