"""Toxicity scores from subword-bag embeddings under a linear softmax.

A word's vector is the mean of the vectors of its character n-grams and of the
word itself; a document's vector is the mean over its words; a linear softmax
turns it into the probability that the document is toxic. All parameters are
trained together, so a misspelt or unseen word inherits the vectors of the
n-grams it shares with known ones.

The softmax is linear, so after training each n-gram adds one number to a
document's logit. Only those numbers are shipped to the executors.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.sampling import bounded_sample, held_out

WORD = re.compile(r"[^\W\d_]+")
#: Distinct words whose scores a worker remembers before it starts over.
CACHED_WORDS = 500_000
#: Texts whose words are held in memory together.
TEXTS_AT_ONCE = 200
#: Distinct words whose n-grams are found together in training.
WORDS_AT_ONCE = 20_000
#: Longer runs of letters are words written without spaces, and count as several.
LONGEST_WORD = 40


@dataclass(frozen=True)
class ToxicityParameters:
    """How much is learned from, and how.

    training_rows bounds the labelled documents that training reads, half of
    them toxic if there are enough. Each counts with its whole text, and scoring
    has no such bound.
    """

    training_rows: int = 6_000
    buckets: int = 1 << 18
    dimensions: int = 4
    shortest: int = 3
    longest: int = 5
    steps: int = 400
    batch_rows: int = 64
    rate: float = 0.05
    seed: int = 7


def words_of(text: str | None, p: ToxicityParameters) -> list[str]:
    """The words of a text in lower case; long runs of letters in parts that overlap, so that no n-gram is lost."""
    words = WORD.findall(text.lower()) if text else []
    if not words or max(map(len, words)) <= LONGEST_WORD:
        return words
    shared = p.longest - 1
    return [w[i : i + LONGEST_WORD] for w in words for i in range(0, max(len(w) - shared, 1), LONGEST_WORD - shared)]


def word_counts(text: str | None, p: ToxicityParameters) -> dict[str, int]:
    """How often each word stands in a text, in the order of the words."""
    return dict(sorted(Counter(words_of(text, p)).items()))


def subword_buckets(words: list[str], p: ToxicityParameters) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of ``<word>`` and of the word itself: (buckets, how many for each word)."""
    marked = [f"<{w}>" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    ends = np.repeat(np.cumsum(lengths), lengths)
    at, owner = np.arange(len(codes)), np.repeat(np.arange(len(marked)), lengths)
    rolling, grams, owners = np.zeros(len(codes), np.uint64), [], []
    for n in range(1, p.longest + 1):
        more = codes[n - 1 :] if n > 1 else codes
        rolling = (rolling[: len(more)] * np.uint64(0x100000001B3)) ^ (more + np.uint64(n))
        if n >= p.shortest:
            inside = at[: len(more)] + n <= ends[: len(more)]
            grams.append(rolling[inside])
            owners.append(owner[: len(more)][inside])
    starts = np.cumsum(lengths) - lengths
    powers = np.power(np.uint64(0x9E3779B97F4A7C15), np.arange(LONGEST_WORD + 2, dtype=np.uint64))
    whole = np.add.reduceat(codes * powers[at - starts[owner]], starts) if len(words) else np.zeros(0, np.uint64)
    grams.append(whole ^ np.uint64(0xABCDEF))
    owners.append(np.arange(len(words)))
    flat, of = np.concatenate(grams), np.concatenate(owners)
    flat ^= flat >> np.uint64(29)
    flat *= np.uint64(0xBF58476D1CE4E5B9)
    flat = (flat >> np.uint64(20)) % np.uint64(p.buckets)
    order = np.argsort(of, kind="stable")
    return flat[order].astype(np.int64), np.bincount(of, minlength=len(words))


class ToxicityModel:
    """The trained weights: one logit contribution for each n-gram bucket."""

    def __init__(self, weights: np.ndarray, bias: float, parameters: ToxicityParameters):
        self.weights, self.bias, self.parameters = weights, bias, parameters
        self._known: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}

    def probability(self, text: Column) -> Column:
        """The score of each whole text as a column."""
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def scored(batch: pd.Series) -> pd.Series:
            return pd.Series(shared.value.score(batch.tolist()))

        return scored(text)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of being toxic for each text; a text without words gets the bias alone."""
        parts = [self._score(texts[i : i + TEXTS_AT_ONCE]) for i in range(0, len(texts), TEXTS_AT_ONCE)]
        return np.concatenate(parts or [np.zeros(0)])

    def _score(self, texts: list[str | None]) -> np.ndarray:
        found = [words_of(t, self.parameters) for t in texts]
        if len(self._known) > CACHED_WORDS:
            self._known = {}
        known = self._known
        if new := list({w for words in found for w in words if w not in known}):
            buckets, counts = subword_buckets(new, self.parameters)
            sums = np.add.reduceat(self.weights[buckets], np.cumsum(counts) - counts)
            known.update(zip(new, (sums / counts).tolist()))
        logits = np.array([sum(map(known.__getitem__, w)) / max(len(w), 1) for w in found]) + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train_toxicity(
    texts: Iterable[dict[str, int]], toxic: list[int], p: ToxicityParameters = ToxicityParameters(), toxic_share: float | None = None
) -> ToxicityModel:
    """Fit n-gram vectors and softmax weights together by Adam on the labelled texts, given as word counts.

    toxic_share is the share of toxic rows where scores will be used, if the
    given texts hold more or fewer of them; the bias is moved accordingly.

    With no rows, or rows of one label only, every score is the smoothed share
    of toxic rows.
    """
    y = np.asarray(toxic, np.float64)
    share = (y.sum() + 1) / (len(y) + 2)
    prior = float(np.log(share / (1 - share)))
    if len(y) == 0 or y.min() == y.max():
        return ToxicityModel(np.zeros(p.buckets), prior, p)
    number: dict[str, int] = {}
    documents, shares = [], []
    rng = np.random.default_rng(p.seed)
    for counts in texts:
        documents.append(np.fromiter((number.setdefault(w, len(number)) for w in counts), np.int64, len(counts)))
        times = np.fromiter(counts.values(), np.float32, len(counts))
        shares.append(times / max(times.sum(), 1))
    words = list(number)
    parts = [subword_buckets(words[i : i + WORDS_AT_ONCE], p) for i in range(0, len(words), WORDS_AT_ONCE)]
    buckets, counts = (np.concatenate([np.zeros(0, np.int32), *(part[k].astype(np.int32) for part in parts)]) for k in (0, 1))
    first = np.cumsum(counts) - counts
    vectors = rng.normal(0, 0.1, (p.buckets, p.dimensions)).astype(np.float32)
    out = rng.normal(0, 0.1, (p.dimensions, 2)).astype(np.float32)
    bias = np.array([0.0, prior], np.float32)
    slots = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, out, bias)]
    steps = 0

    def adam(values, gradient, slot, rows=slice(None)):
        mean, square = slot
        mean[rows] = 0.9 * mean[rows] + 0.1 * gradient
        square[rows] = 0.99 * square[rows] + 0.01 * gradient**2
        rate = p.rate * np.sqrt(1 - 0.99**steps) / (1 - 0.9**steps)
        values[rows] -= rate * mean[rows] / (np.sqrt(square[rows]) + 1e-8)

    while steps < p.steps:
        for rows in np.array_split(rng.permutation(len(y)), -(-len(y) // p.batch_rows)):
            steps += 1
            sizes = np.array([len(documents[i]) for i in rows])
            words, inverse = np.unique(np.concatenate([documents[i] for i in rows]), return_inverse=True)
            if not len(words):
                continue
            # Share of each distinct word of the batch in each document.
            mix = np.zeros((len(rows), len(words)), np.float32)
            mix[np.repeat(np.arange(len(rows)), sizes), inverse] = np.concatenate([shares[i] for i in rows])
            n = counts[words]
            starts = np.cumsum(n) - n
            grams = buckets[np.repeat(first[words] - starts, n) + np.arange(n.sum())]
            word_vectors = np.add.reduceat(vectors[grams], starts) / n[:, None]
            hidden = mix @ word_vectors
            logits = hidden @ out + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(rows)), y[rows].astype(int)] -= 1
            wrong = chance / len(rows)
            to_words = mix.T @ (wrong @ out.T) / n[:, None]
            used, place = np.unique(grams, return_inverse=True)
            of = np.repeat(np.arange(len(words)), n)
            to_grams = np.stack([np.bincount(place, to_words[of, k], len(used)) for k in range(p.dimensions)], 1)
            adam(vectors, to_grams.astype(np.float32), slots[0], used)
            adam(out, hidden.T @ wrong, slots[1])
            adam(bias, wrong.sum(0), slots[2])
    side = (out[:, 1] - out[:, 0]).astype(np.float64)
    moved = 0.0
    if toxic_share is not None:
        expected = min(max(toxic_share, 1e-4), 1 - 1e-4)
        moved = np.log(expected / (1 - expected)) - np.log(y.mean() / (1 - y.mean()))
    return ToxicityModel(vectors @ side, float(bias[1] - bias[0] + moved), p)


def fit_toxicity(documents: DataFrame, labels: DataFrame, p: ToxicityParameters = ToxicityParameters()) -> ToxicityModel:
    """Learn from ``documents`` (doc_id, text) joined to ``labels`` (doc_id, toxic 0 or 1).

    Reads about p.training_rows labelled rows, half of each label. The words of
    each whole text are counted on the executors.
    """
    labels = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1))
    share = labels.agg(F.avg("toxic")).first()[0]
    sample = bounded_sample(labels, "doc_id", "toxic", p.training_rows // 2)

    @F.udf("string", useArrow=True)
    def counted(text):
        return " ".join(f"{word} {n}" for word, n in word_counts(text, p).items())

    # At most about p.training_rows ids, so the texts needn't be shuffled.
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", counted("text").alias("words"))
    rows = sorted(map(tuple, rows.collect()))
    # Read one text at a time: as text, the counts take a tenth of the memory.
    counts = (dict(zip(words.split()[::2], map(int, words.split()[1::2]))) for _, _, words in rows)
    return train_toxicity(counts, [toxic for _, toxic, _ in rows], p, share)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out quarter.

    One row for each document: doc_id, held_out, score (0 to 1, higher: likelier
    toxic) and predicted (1 from a score of 0.3). An empty or missing text gets
    the score that a text without any known word gets.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.probability(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
