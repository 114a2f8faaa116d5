"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language with Spark and turns them into a matrix of
log-probabilities of fixed size. The matrix is broadcast; executors score whole
batches of texts with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.sampling import bounded_sample, held_out

ORDERS = (2, 3, 4)
BUCKETS = 1 << 16
#: Labelled documents of each language that training reads, about.
ROWS_PER_LANGUAGE = 3_000
#: Added to every n-gram count.
SMOOTHING = 0.5
#: Characters that are worked on at once.
SLAB = 1 << 18
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_slabs(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed n-grams of lower-cased texts: (index of the text, its letters, its n-gram buckets) by pieces.

    Everything that is no letter counts as a space, and runs of spaces as one. A
    text begins and ends with a space. A long text comes in several pieces, each
    with the n-grams that end in it, so that every n-gram comes once.
    """
    letters = _letters()
    for i, text in enumerate(texts):
        text = f"{(text or '').lower()} "
        before, after_letter = np.full(1, 32, np.uint32), False
        for start in range(0, len(text), SLAB):
            codes = np.frombuffer(text[start : start + SLAB].encode("utf-32-le", "surrogatepass"), np.uint32)
            known = letters[codes]
            kept = known.copy()
            kept[1:] |= known[:-1]
            kept[0] |= after_letter
            after_letter = known[-1]
            if not kept.any():
                continue
            codes = np.concatenate([before, np.where(known, codes, np.uint32(32))[kept]])
            grams, rolling = [], codes * np.uint32(0x9E3779B1)
            for n in range(2, max(ORDERS) + 1):
                rolling = (rolling[:-1] ^ codes[n - 1 :]) * np.uint32(0x85EBCA6B + 2 * n)
                if n in ORDERS:
                    grams.append(rolling[max(len(before) - n + 1, 0) :] >> np.uint32(16))
            before = codes[-(max(ORDERS) - 1) :]
            yield i, known.sum(), np.concatenate(grams)


class LanguageModel:
    """Log-probabilities of n-gram buckets (rows) by language (columns), and of the languages."""

    def __init__(self, languages: list[str], weights: np.ndarray, priors: np.ndarray):
        self.languages, self.weights, self.priors = languages, weights, priors

    def score(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The likeliest language of each text, its probability, and whether the text fits it.

        A text fits if its n-grams are likelier in that language than if all were
        equally frequent. Without a letter or a learnt language: und, 0 and false.
        """
        logs = np.tile(self.priors, (len(texts), 1))
        letters, n_grams = np.zeros((2, len(texts)), np.int64)
        for i, n, grams in gram_slabs(texts):
            counts = np.bincount(grams, minlength=BUCKETS) if len(grams) > BUCKETS // 2 else None
            logs[i] += counts @ self.weights if counts is not None else self.weights.take(grams, 0).sum(0, dtype=np.float64)
            letters[i] += n
            n_grams[i] += len(grams)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        best = logs.argmax(1)
        chance = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
        names = [self.languages[b] if n else UNDETERMINED for b, n in zip(best, letters)]
        fits = logs.max(1) - self.priors.max() > -np.log(BUCKETS) * n_grams
        return names, np.where(letters > 0, chance, 0.0), fits & (letters > 0)

    def predict(self, text: Column) -> Column:
        """A struct of ``lang``, ``score`` and ``fits`` for each whole text."""
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.pandas_udf("lang string, score double, fits boolean")
        def predicted(batch: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(dict(zip(("lang", "score", "fits"), shared.value.score(batch.tolist()))))

        return predicted(text)


def fit_languages(rows: DataFrame, key: str, text: str, lang: str, per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` rows of each language that ``lang`` names.

    N-grams are counted where the texts are and summed by Spark; at most one
    number for each bucket and language reaches the driver.
    """
    sample = bounded_sample(rows.select(key, text, lang), key, lang, per_language)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch[lang].tolist()
            for i, _, grams in gram_slabs(batch[text].tolist()):
                total = totals.setdefault(names[i], np.zeros(BUCKETS, np.int64))
                total += np.bincount(grams, minlength=BUCKETS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": name, "bucket": used, "n": total[used]})

    sums = sample.mapInPandas(counted, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    counts[sums["bucket"], sums["lang"].map({x: i for i, x in enumerate(languages)}).astype(int)] += sums["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32), np.zeros(len(languages)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those outside the held-out quarter.

    One row for each document: doc_id, held_out, lang_pred (``und`` if the text
    is missing or has no letter) and score, the probability of that language.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(documents.where(~held_out(F.col("doc_id"))), "doc_id", "text", "lang")
    found = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
