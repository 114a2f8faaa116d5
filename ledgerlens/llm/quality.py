"""Quality rules: countable traits of a text, judged by an isolation forest.

Fixed rules reject texts that are too short or mostly repeat themselves. For
the rest, each rule statistic has a forest of trees that split the range of all
texts at random; a text that a few splits set apart is unlike the others. The score from
which a statistic rejects texts comes from all rows that people have labelled; a
statistic that doesn't tell bad from good texts among them rejects none.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from math import ceil, log, log2
from string import ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MARKS = "!?.,;:"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Rule statistics that the forests look at: averages and shares, so that a text's length alone doesn't make it odd.
TRAITS = ("word_length", "symbols", "marks", "capitals", "repeats")


def repeat_words(words: list[bytes]) -> int:
    """Words that stand in a window of three words found twice or more, the first find included."""
    windows = [*zip(words, words[1:], words[2:])]
    if len({*windows}) == len(windows):
        return 0
    found = Counter(windows)
    starts = np.array([found[w] > 1 for w in windows])
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(starts)] |= starts
    return int(inside.sum())


def repeat_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split("\n")
    if len({*lines}) == len(lines):
        return 0
    return sum(n - 1 for line, n in Counter(lines).items() if line.strip(WHITE_SPACE))


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts and traits of one whole text; a missing one counts as empty.

    Words are runs of anything but ASCII white space.
    """
    encoded = (text or "").encode("utf-8", "surrogatepass")
    words = encoded.split()
    if not words:
        return [0] * len(COUNTS), [0.0] * len(TRAITS)
    found = np.bincount(np.frombuffer(encoded, np.uint8), minlength=256)
    of = lambda signs: int(found[[*signs.encode()]].sum())
    chars = len(text) - of(WHITE_SPACE)
    repeats = repeat_words(words)
    counts = [len(words), chars, of(SYMBOLS), repeat_lines(text), repeats]
    shares = [of(SYMBOLS) / chars, of(MARKS) / chars, of(ascii_uppercase) / chars]
    return counts, [chars / len(words), *shares, repeats / len(words)]


@dataclass(frozen=True)
class ForestParameters:
    """How the forests are grown and their thresholds set.

    A threshold lets go of most_lost of the good labelled rows at most, and
    holds only if it catches lift times that share of the bad ones.
    """

    trees: int = 50
    most_lost: float = 0.001
    lift: float = 50
    seed: int = 11


#: Traits are counted in steps of a third of a percent, finer ones near zero; the last step takes all greater values.
STEPS = 9_000
VALUES = np.expm1(np.arange(STEPS) / 300) / 1000


def trait_steps(traits: np.ndarray) -> np.ndarray:
    """The step of each trait value, by which texts are counted and judged."""
    return np.minimum(np.rint(300 * np.log1p(1000 * traits)), STEPS - 1).astype(int)


def _usual_path(n: float) -> float:
    """Mean path length of an unsuccessful search among n rows, by which path lengths are scaled."""
    return 2 * (log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n > 1)


def isolation_scores(counts: np.ndarray, p: ForestParameters) -> np.ndarray:
    """For each step of a trait, a score near 1 if few random splits set it apart from the texts counted in ``counts``.

    Every tree splits the range of all counted texts until a part has one step
    left, or is as deep as a balanced tree of them.
    """
    rng = np.random.default_rng(p.seed)
    seen = np.flatnonzero(counts)
    values, every = VALUES[seen].tolist(), VALUES.tolist()
    before = [0, *np.cumsum(counts[seen]).tolist()]
    deepest = ceil(log2(max(before[-1], 2)))
    paths = np.zeros(STEPS)
    for _ in range(p.trees):
        # A part: its counted steps, the steps of the whole range that fall to it, and its depth.
        todo = [(0, len(seen), 0, STEPS, 0)]
        while todo:
            first, end, low, high, depth = todo.pop()
            if end - first < 2 or depth == deepest:
                paths[low:high] += depth + _usual_path(before[end] - before[first])
                continue
            border = values[first] + (values[end - 1] - values[first]) * (1 - rng.random())
            at, middle = bisect_left(values, border, first + 1, end - 1), bisect_left(every, border, low, high)
            middle = min(max(middle, seen[at - 1] + 1), seen[at])
            todo += [(first, at, low, middle, depth + 1), (at, end, middle, high, depth + 1)]
    return 2 ** -(paths / p.trees / (_usual_path(before[-1]) or 1.0))


class QualityModel:
    """For each trait that tells bad from good texts, the steps at which it rejects a text."""

    def __init__(self, counts: np.ndarray, p: ForestParameters = ForestParameters()):
        """counts: for each trait and step the numbers of all texts, of good and of bad labelled ones."""
        self.judges: list[tuple[int, np.ndarray]] = []
        for trait, (every, good, bad) in enumerate(counts.transpose(0, 2, 1)):
            if not (every.any() and good.any() and bad.any()):
                continue
            scores = isolation_scores(every, p)
            order = np.argsort(scores, kind="stable")
            place = ceil((good.sum() - 1) * (1 - p.most_lost))
            border = scores[order][np.searchsorted(np.cumsum(good[order]), place, side="right")]
            if bad[scores > border].sum() >= p.lift * p.most_lost * bad.sum():
                self.judges.append((trait, scores > border))

    def odd(self, traits: np.ndarray) -> np.ndarray:
        """Whether any trait sets a text apart from the others."""
        steps, found = trait_steps(traits), np.zeros(len(traits), bool)
        for trait, rejected in self.judges:
            found |= rejected[steps[:, trait]]
        return found

    def judge(self, text: Column) -> Column:
        """A struct for each whole text: the counts of COUNTS, ``base_failed`` and ``kept``."""
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean")
        def judged(batch: pd.Series) -> pd.DataFrame:
            found = [text_statistics(t) for t in batch]
            out = pd.DataFrame([counts for counts, _ in found], columns=COUNTS)
            out["base_failed"] = breaks_rules(out["n_words"], out["n_repeat_words"])
            out["kept"] = ~out["base_failed"] & ~shared.value.odd(np.array([traits for _, traits in found]).reshape(-1, len(TRAITS)))
            return out

        return judged(text)


def breaks_rules(n_words, n_repeat_words):
    """The fixed rules: fewer than 50 words, or over half of them in repeated windows. For columns and arrays alike."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def fit_quality(documents: DataFrame, labels: DataFrame, p: ForestParameters = ForestParameters()) -> QualityModel:
    """Grow forests over all ``documents`` (doc_id, text); set thresholds by all ``labels`` (doc_id, quality 0 or 1).

    Only rows that pass the fixed rules count. Texts are measured and counted on
    the executors; the driver gets at most STEPS rows of counts for each trait,
    however many texts there are.
    """

    @F.pandas_udf("array<int>")
    def measured(batch: pd.Series) -> pd.Series:
        found = [text_statistics(t) for t in batch]
        steps = trait_steps(np.array([traits for _, traits in found]).reshape(-1, len(TRAITS)))
        return pd.Series([None if breaks_rules(c[0], c[4]) else s for (c, _), s in zip(found, steps.tolist())], dtype=object)

    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")
    )
    steps = documents.select("doc_id", measured("text").alias("steps")).join(known, "doc_id", "left")
    table = np.zeros((len(TRAITS), STEPS, 3), np.int64)
    counted = steps.select("good", "bad", F.posexplode("steps").alias("trait", "step")).groupBy("trait", "step").agg(
        F.count(F.lit(1)).alias("every"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "bad")]
    )
    for row in counted.collect():
        table[row.trait, row.step] = row.every, row.good, row.bad
    return QualityModel(table, p)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is worth keeping.

    One row for each document: doc_id, the five counts, base_failed (by the
    fixed rules) and kept (false too if a forest finds the text odd).
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_quality(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    judged = documents.select("doc_id", model.judge(F.col("text")).alias("judged"))
    return judged.select("doc_id", *(F.col(f"judged.{c}").alias(c) for c in (*COUNTS, "base_failed", "kept")))
