"""Benchmark items that leaked into a corpus, copied or edited.

A leak is an item that aligns with a part of a document at a high enough score.
Such an alignment can't do without a number of the item's pairs of neighbouring
words, each with one other word between them at most. So only where a document
holds that many pairs of an item close together are its words aligned with the
item, and still no leak is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.passages import MATCH, Passages, align

#: Least score of a leak, as a share of the score of a full copy.
LEAST_SCORE = 0.5
#: Fewer equal words than this are no leak, however short the item.
LEAST_WORDS = 3
#: Characters of items that are held in memory at once; more items take more passes over the documents.
BLOCK_CHARACTERS = 20_000_000
CACHED_ALIGNMENTS = 100_000
#: Bits of a word's number in the key of a pair: enough for any block.
PAIR_BITS = 31


def item_blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple]]:
    """The items in blocks of bounded size, each read by a query of its own."""
    items = items.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARACTERS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block).distinct().collect()
        yield sorted(((r.key, r.text) for r in rows), key=lambda r: (r[0] is not None, r))


class PairIndex:
    """Where pairs of neighbouring words stand in items, to tell which items a text may hold.

    Say an alignment of an item of n words has m equal ones. Of the m - 1 steps
    between them, p keep a pair with one word between at most, g leave out words
    of the item and cost 1 or more, and the others cost 2 or more. The score is
    then 2 + 2p + g at most, and p + 2g < n. For a score of s, p is therefore at
    least (2s - n - 3) / 3, and the equal words lie within 3n - s words.

    As that many pairs are needed, half as many can be left out of the index:
    those that most items share, which would be found everywhere.
    """

    def __init__(self, items: list[np.ndarray]):
        n = np.array([len(i) for i in items], np.int64)
        score = np.ceil(LEAST_SCORE * MATCH * n).astype(np.int64)
        pairs = np.maximum(-(-(2 * score - n - 3) // 3), 1)
        self.reach = 3 * n - score
        self.needed = pairs - pairs // 2
        long = [i for i, item in enumerate(items) if len(item) >= LEAST_WORDS]
        keys = np.concatenate([np.zeros(0, np.int64), *(items[i][:-1] << PAIR_BITS | items[i][1:] for i in long)])
        owners = np.repeat(np.array(long, np.int64), n[long] - 1)
        _, same, times = np.unique(keys, return_inverse=True, return_counts=True)
        order = np.lexsort((-times[same], owners))
        rank = np.arange(len(keys)) - np.searchsorted(owners, owners)
        order = order[rank >= (pairs // 2)[owners]]
        order = order[np.argsort(keys[order], kind="stable")]
        self.owners = owners[order]
        self.keys, self.first, self.times = np.unique(keys[order], return_index=True, return_counts=True)

    def regions(self, numbers: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Parts of a text that may hold an item: (item, first and end position)."""
        if len(numbers) < LEAST_WORDS or not len(self.keys):
            return
        pairs = np.concatenate([numbers[:-1] << PAIR_BITS | numbers[1:], numbers[:-2] << PAIR_BITS | numbers[2:]])
        at = np.flatnonzero((pairs >> PAIR_BITS > 0) & (pairs & ((1 << PAIR_BITS) - 1) > 0))
        slots = np.minimum(np.searchsorted(self.keys, pairs[at]), len(self.keys) - 1)
        there = self.keys[slots] == pairs[at]
        at, slots = at[there], slots[there]
        at = np.where(at < len(numbers) - 1, at, at - (len(numbers) - 1))
        times = self.times[slots]
        inside = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        owners, at = self.owners[np.repeat(self.first[slots], times) + inside], np.repeat(at, times)
        order = np.lexsort((at, owners))
        owners, at = owners[order], at[order]
        # The last of the pairs needed, counted from each one.
        last = np.arange(len(at)) + self.needed[owners] - 1
        full = np.flatnonzero(last < len(at))
        full = full[(owners[last[full]] == owners[full]) & (at[last[full]] - at[full] <= self.reach[owners[full]])]
        item, first, end = -1, 0, 0
        for owner, place in zip(owners[full].tolist(), at[full].tolist()):
            reach = int(self.reach[owner])
            if owner != item or place - reach > end:
                if item >= 0:
                    yield item, first, end
                item, first = owner, max(0, place - reach)
            end = place + reach + 2
        if item >= 0:
            yield item, first, end


class LeakFinder:
    """Finds a block of items in texts, and remembers alignments that it has made."""

    def __init__(self, block: list[tuple]):
        self.keys, self.index = [k for k, _ in block], Passages(t for _, t in block)
        self.pairs = PairIndex(self.index.passages)
        self._known: dict[tuple[int, bytes], tuple[int, int]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}

    def find(self, text: str | None) -> Iterator[tuple[int, float, int]]:
        """Items that a text holds: (number in the block, score, equal words)."""
        numbers, _ = self.index.read(text)
        best: dict[int, tuple[int, int]] = {}
        for passage, first, end in self.pairs.regions(numbers):
            words, around = self.index.passages[passage], numbers[first:end]
            at = passage, around.tobytes()
            if at not in self._known:
                if len(self._known) > CACHED_ALIGNMENTS:
                    self._known.clear()
                self._known[at] = align(words, around, -len(words), len(around))[:2]
            best[passage] = max(best.get(passage, (0, 0)), self._known[at])
        for passage, (score, equal) in best.items():
            share = score / (MATCH * len(self.index.passages[passage]))
            if share >= LEAST_SCORE and equal >= LEAST_WORDS:
                yield passage, share, equal

    def leaking(self, text: Column) -> Column:
        """Whether each text holds an item."""
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.pandas_udf("boolean")
        def judged(batch: pd.Series) -> pd.Series:
            return pd.Series([next(shared.value.find(t), None) is not None for t in batch], dtype=bool)

        return judged(text)


def leaks(
    documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Pairs of a document and an item that it holds, copied or edited.

    One row for each pair: the document's key and the item's, score (1 for a
    full copy, at least LEAST_SCORE), and the words of the item found there.
    Items of which fewer than LEAST_WORDS words are found are never reported,
    nor are missing texts.
    """
    spark = documents.sparkSession
    kinds = {key: documents.schema[key].dataType.simpleString(), item_key: items.schema[item_key].dataType.simpleString()}
    schema = f"`{key}` {kinds[key]}, `{item_key}` {kinds[item_key]}, score double, n_words long"
    found = spark.createDataFrame([], schema)
    for block in item_blocks(items, item_key, item_text):
        shared = spark.sparkContext.broadcast(LeakFinder(block))

        def aligned(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            finder = shared.value
            for batch in batches:
                rows = [
                    (doc, finder.keys[item], share, equal)
                    for doc, content in zip(batch[key], batch[text])
                    for item, share, equal in finder.find(content)
                ]
                yield pd.DataFrame(rows, columns=[key, item_key, "score", "n_words"])

        found = found.union(documents.select(key, text).mapInPandas(aligned, schema))
    return found


def without_leaks(documents: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that hold no item, judged row by row, so that ids don't matter and no text is shuffled."""
    for block in item_blocks(items, item_key, item_text):
        documents = documents.where(~LeakFinder(block).leaking(F.col(text)))
    return documents


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents: doc_id, item_id, score and n_words."""
    return leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
