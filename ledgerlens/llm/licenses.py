"""Licenses in documents, with how much of each is there and where.

Short statements that name a license are fingerprinted by winnowing: of each few
neighbouring word n-grams, the one with the smallest hash is kept in an inverted
index. Where a document holds one, the statement is aligned with the words
around it, within a band of small shifts.

Whole license texts and notices are found in the same way. As they are long, and
parts may be missing, their fingerprints are first chained in the order in which
a document holds them, one chain for each copy, and aligned from one to the next.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.passages import GRAM, PassageIndex, align

#: Customary statements by which a text or file names its license.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "ISC": "Released under the ISC License.",
    "BSD": "Released under the BSD License.",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
    **{
        f"{short}-{version}": f"This work is licensed under the GNU {kind}General Public License, version {version.removesuffix('.0')}."
        for short, kind, versions in (("GPL", "", ("2.0", "3.0")), ("LGPL", "Lesser ", ("2.1", "3.0")), ("AGPL", "Affero ", ("3.0",)))
        for version in versions
    },
    **{
        f"CC-{kind}-{version}": f"Licensed under CC {kind} {version}."
        for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    },
}
#: Neighbouring n-grams of which one is kept: every shared run of GRAM + WINDOW - 1 words is found.
WINDOW = 2
#: Words that may be added or missing before the alignment leaves its band.
BAND = 6
LEAST_COVERAGE = 0.8
#: Words of a license text from which a part of it is reported, and other words that may stand between them.
LEAST_WORDS = 20
LONGEST_GAP = 50
#: For whole texts: n-grams of which one is kept, and hits that every LEAST_WORDS equal words have at least.
TEXT_WINDOW = 4
LEAST_HITS = LEAST_WORDS // (GRAM + TEXT_WINDOW - 1)
#: Earlier hits that a chain may go on from, and the most words that a shift costs.
LOOK_BACK = 64
DEAREST_SHIFT = 10
#: What tells licenses apart that are named alike: their names, conditions and versions.
TELLING = re.compile(
    r"\b(?:mit|isc|bsd|apache|mozilla|eclipse|zlib|lesser|library|affero|documentation|by(?:-(?:nc|sa|nd))+"
    r"|noncommercial|sharealike|noderivatives|noderivs)\b|\d+(?:\.\d+)*"
)


def telling(statement: str) -> set[str]:
    """The words of a statement that say which license it means; version 2.0 is version 2."""
    return {re.sub(r"(?<=\d)(\.0)+$", "", w) for w in TELLING.findall(statement.lower())}


def winnow(keys: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Positions of the smallest hash in each window; of equal ones, the last."""
    hashes = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(11)
    starts = range(max(1, len(keys) - window + 1)) if len(keys) else ()
    last = lambda part: len(part) - 1 - int(part[::-1].argmin())
    return np.array(sorted({s + last(hashes[s : s + window]) for s in starts}), np.int64)


def license_texts() -> dict[str, str]:
    """Whole texts and notices of common licenses, by name."""
    folder = files("ledgerlens.llm") / "license_texts"
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")}


def chains(at: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
    """Hits that follow each other in a document (``at``) as in a text (``places``), one chain for each copy.

    A hit goes on from the earlier one that makes the longest chain. A shift
    between the two costs some words, so that a text that starts again starts
    another chain. What repeats within a text makes no chain beside the text's
    own. The hits are sorted by ``at``.
    """
    score, before = np.full(len(at), float(GRAM)), np.full(len(at), -1)
    for i in range(1, len(at)):
        low = max(0, i - LOOK_BACK)
        here, there = at[i] - at[low:i], places[i] - places[low:i]
        onward = score[low:i] + np.minimum(np.minimum(here, there), GRAM) - np.minimum(np.abs(here - there) / 4, DEAREST_SHIFT)
        onward[(here <= 0) | (there <= 0) | (here > LONGEST_GAP)] = 0
        best = int(onward.argmax())
        if onward[best] > score[i]:
            score[i], before[i] = onward[best], low + best
    found, used, taken = [], np.zeros(len(at), bool), np.zeros(len(at), bool)
    for i in np.argsort(-score, kind="stable"):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if len(chain) >= LEAST_HITS and 2 * taken[chain].sum() < len(chain):
            found.append(np.array(chain[::-1]))
            taken[chain[-1] : chain[0] + 1] = True
    return found


def _run(same: np.ndarray) -> int:
    """How many are true before the first that isn't."""
    return len(same) if same.all() else int(same.argmin())


def aligned_part(passage: np.ndarray, numbers: np.ndarray, at: np.ndarray, places: np.ndarray) -> tuple[int, int, int, int, int]:
    """Align a text with a document from hit to hit: (equal words, first and end position here, first and end in the text).

    Between two hits without a shift, words stand opposite each other; else the
    words between are aligned within the band that the shift makes.
    """
    equal = 0
    for a, p, next_a, next_p in zip(at[:-1], places[:-1], at[1:], places[1:]):
        if next_a - a == next_p - p:
            equal += int((numbers[a:next_a] == passage[p:next_p]).sum())
        else:
            shift = (next_a - a) - (next_p - p)
            equal += align(passage[p:next_p], numbers[a:next_a], min(0, shift) - BAND, max(0, shift) + BAND)[1]
    first, low, last, high = int(at[0]), int(places[0]), int(at[-1]), int(places[-1])
    back, ahead = min(first, low), min(len(numbers) - last, len(passage) - high)
    back = _run(numbers[first - back : first][::-1] == passage[low - back : low][::-1])
    ahead = _run(numbers[last : last + ahead] == passage[high : high + ahead])
    return equal + back + ahead, first - back, last + ahead, low - back, high + ahead


def text_parts(index: PassageIndex, numbers: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """Parts of the indexed texts: (text, equal words, first and end position here, first and end position in the text)."""
    at, keys = index.grams(numbers)
    if len(at) < LEAST_HITS:
        return []
    first = np.searchsorted(index.keys, keys)
    times = np.searchsorted(index.keys, keys, "right") - first
    hits = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
    owners, places, at = index.owners[hits], index.places[hits], np.repeat(at, times)
    order = np.lexsort((places, at, owners))
    owners, places, at = owners[order], places[order], at[order]
    cuts = np.flatnonzero((np.diff(owners) != 0) | (np.diff(at) > LONGEST_GAP)) + 1
    borders = np.concatenate([[0], cuts, [len(at)]])
    found = []
    for low, high in zip(borders[:-1], borders[1:]):
        if high - low < LEAST_HITS:
            continue
        here, there = at[low:high], places[low:high]
        for chain in chains(here, there):
            equal, start, end, *span = aligned_part(index.passages[owners[low]], numbers, here[chain], there[chain])
            if equal >= LEAST_WORDS and 2 * equal >= end - start:
                found.append((int(owners[low]), equal, start, end, *span))
    return found


def another_license(part: str, template: str) -> bool:
    """Whether a name or condition stands much more often in one of two like texts, as Affero does in AGPL and GPL."""
    here, there = (Counter(w for w in TELLING.findall(t.lower()) if not w[0].isdigit()) for t in (part, template))
    return any(abs(here[w] - there[w]) > max(1, max(here[w], there[w]) // 2) for w in here | there)


def license_matches(
    documents: DataFrame,
    templates: dict[str, str] = TEMPLATES,
    key: str = "doc_id",
    text: str = "text",
    texts: dict[str, str] | None = None,
) -> DataFrame:
    """Every place in ``documents`` that states a license or holds a part of a license's text.

    One row for each place: the document's key, license (the name of the
    statement or text), coverage (the share of its words found there), and
    span_start and span_end, positions in the document's characters. Statements
    count from LEAST_COVERAGE, whole texts (by default license_texts()) from
    LEAST_WORDS words. Of templates that fit the same place, the one with most
    words there is reported, less the words that it doesn't explain. A place that names another license or version than
    the template isn't one of its places. A missing or empty text has none.
    """
    texts = license_texts() if texts is None else texts
    index, whole = PassageIndex(templates.values()), PassageIndex(texts.values())
    index.choose(winnow)
    whole.choose(lambda keys: winnow(keys, TEXT_WINDOW))
    told = [telling(t) for t in templates.values()]
    shared = documents.sparkSession.sparkContext.broadcast((index, list(templates), told, whole, list(texts.items())))

    @F.pandas_udf("array<struct<license string, coverage double, span_start long, span_end long>>")
    def scanned(batch: pd.Series) -> pd.Series:
        index, names, told, whole, texts = shared.value
        out = []
        for content in batch:
            numbers, written = index.read(content)
            candidates, parts = index.candidates(numbers), text_parts(whole, whole.read(content)[0])
            spans = [m.span() for m in re.finditer(r"\S+", content)] if candidates or parts else []
            between = lambda first, end: (spans[written[first]][0], spans[written[end - 1]][1])
            places = set()
            for passage, start in candidates:
                words = index.passages[passage]
                _, equal, first, end = align(words, numbers, start - BAND, start + BAND)
                if equal >= LEAST_COVERAGE * len(words):
                    # A last word that differs, such as the version, lies just behind the equal ones.
                    last = min(end + len(words) - equal, len(written)) if numbers[end - 1] != words[-1] else end
                    if telling(content[slice(*between(first, last))]) == told[passage]:
                        places.add((equal, equal / len(words), first, end, names[passage]))
            for passage, equal, first, end, low, high in parts:
                name, template = texts[passage]
                length = len(whole.passages[passage])
                words = [w for w in template.split() if re.search(r"[^\W_]", w)]
                if not another_license(content[slice(*between(first, end))], " ".join(words[low:high])):
                    places.add((equal, equal / length, first, end, name))
            kept = []
            for place in sorted(places, key=lambda p: (p[3] - p[2] - 2 * p[0], -p[1], p[2:])):
                if all(place[3] <= k[2] or k[3] <= place[2] for k in kept):
                    kept.append(place)
            rows = []
            for _, share, first, end, name in sorted(kept, key=lambda p: p[2]):
                low, high = between(first, end)
                rows.append({"license": name, "coverage": share, "span_start": low, "span_end": high})
            out.append(rows)
        return pd.Series(out, dtype=object)

    found = documents.select(F.col(key), scanned(F.col(text)).alias("__found"))
    return found.select(key, F.explode("__found").alias("__match")).select(key, "__match.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements and texts in all documents: doc_id, license, coverage, span_start and span_end."""
    return license_matches(spark.read.parquet(f"{folder}/documents.parquet"))
