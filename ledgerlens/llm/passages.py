"""Finding known passages in texts: word numbers, an index of word n-grams, and local alignment."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

SIGNS = re.compile(r"[\W_]+")
CACHED_WORDS = 1_000_000
#: Words of an n-gram; three numbers of 21 bits make one key.
GRAM = 3
WORD_BITS = 21
MATCH, MISMATCH, GAP = 2, -1, -1


class _Numbers(dict):
    """Numbers of written words: that of the bare word, 0 if no passage has it, -1 for signs alone."""

    def __init__(self, bare: dict[str, int]):
        self.bare = bare

    def __missing__(self, word: str) -> int:
        bare = SIGNS.sub("", word)
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = number = self.bare.get(bare, 0) if bare else -1
        return number


class Passages:
    """Known passages as arrays of word numbers, and the numbers of their words. Case and signs don't count."""

    def __init__(self, passages: Iterable[str | None]):
        self.bare: dict[str, int] = {}
        self.passages = [self._number(p or "") for p in passages]
        self.numbers = _Numbers(self.bare)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "numbers"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ = state | {"numbers": _Numbers(state["bare"])}

    def _number(self, text: str) -> np.ndarray:
        words = filter(None, (SIGNS.sub("", w) for w in text.lower().split()))
        return np.array([self.bare.setdefault(w, len(self.bare) + 1) for w in words], np.int64)

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of a whole text, and which of its written words they are."""
        words = text.lower().split() if text else []
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        at = np.flatnonzero(numbers >= 0)
        return numbers[at], at


class PassageIndex(Passages):
    """Passages, and where chosen n-grams stand in them.

    ``chosen`` picks the n-grams that are indexed: it gets a passage's n-gram
    keys and returns positions; by default all are. Passages of fewer than GRAM
    words are never found.
    """

    def __init__(self, passages: Iterable[str | None]):
        super().__init__(passages)
        if len(self.bare) >= 1 << WORD_BITS:
            raise ValueError("too many different words for one index; give the passages in several")
        self.choose(lambda keys: np.arange(len(keys)))

    def choose(self, chosen) -> None:
        """Index the n-grams at the positions that ``chosen`` returns for each passage's keys."""
        found = [(keys := gram_keys(p), chosen(keys)) for p in self.passages]
        keys = np.concatenate([k[at] for k, at in found] or [np.zeros(0, np.int64)])
        owners = np.repeat(np.arange(len(found)), [len(at) for _, at in found])
        places = np.concatenate([at for _, at in found] or [np.zeros(0, np.int64)])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners, self.places = keys[order], owners[order], places[order]

    def grams(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexed n-grams in a text: their positions there and their keys."""
        if len(numbers) < GRAM or not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        known = numbers > 0
        at = np.flatnonzero(known[:-2] & known[1:-1] & known[2:])
        keys = gram_keys(numbers)[at]
        there = self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys
        return at[there], keys[there]

    def candidates(self, numbers: np.ndarray) -> list[tuple[int, int]]:
        """Passages that may stand in a text: (passage, where its first word would be), near repeats left out."""
        found = set()
        for at, key in zip(*self.grams(numbers)):
            first, last = np.searchsorted(self.keys, key), np.searchsorted(self.keys, key, "right")
            found.update((int(o), int(at - p)) for o, p in zip(self.owners[first:last], self.places[first:last]))
        kept: list[tuple[int, int]] = []
        for passage, start in sorted(found):
            if not kept or kept[-1][0] != passage or start - kept[-1][1] > len(self.passages[passage]) // 4:
                kept.append((passage, start))
        return kept


def gram_keys(numbers: np.ndarray) -> np.ndarray:
    """One key for each run of GRAM word numbers."""
    if len(numbers) < GRAM:
        return np.zeros(0, np.int64)
    return (numbers[:-2] << 2 * WORD_BITS) | (numbers[1:-1] << WORD_BITS) | numbers[2:]


def align(passage: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int, int, int]:
    """Best local alignment by Smith and Waterman: (score, equal words, first and end position in ``text``).

    Only cells whose text position minus passage position lies from low to high
    are looked at; low = -len(passage) and high = len(text) look at all.
    """
    steps = np.arange(high - low + 1)
    padded = np.full(len(passage) + high - low + 1, -1, np.int64)  # text[low + k] stands at k
    first, last = max(low, 0), min(len(text), low + len(padded))
    if last > first:
        padded[first - low : last - low] = text[first:last]
    score, equal, start = np.zeros(len(steps), np.int64), np.zeros(len(steps), np.int64), steps + low
    best = (0, 0, 0, 0)
    for i, word in enumerate(passage):
        same = padded[i : i + len(steps)] == word
        fresh = score <= 0
        onward = np.where(fresh, 0, score) + np.where(same, MATCH, MISMATCH)
        equal_on, start_on = np.where(fresh, 0, equal) + same, np.where(fresh, steps + low + i, start)
        # A word of the passage that the text lacks.
        skipped = np.append(score[1:], 0) + GAP
        up = skipped > onward
        onward = np.where(up, skipped, onward)
        equal_on, start_on = np.where(up, np.append(equal[1:], 0), equal_on), np.where(up, np.append(start[1:], 0), start_on)
        # Words that the text has beside the passage: the best cell before, less a gap for each step.
        level = onward - GAP * steps
        top = np.maximum.accumulate(level)
        origin = np.maximum.accumulate(np.where(level == top, steps, 0))
        score, equal, start = np.maximum(top + GAP * steps, 0), equal_on[origin], start_on[origin]
        at = int(score.argmax())
        if score[at] > best[0]:
            best = (int(score[at]), int(equal[at]), int(start[at]), at + low + i + 1)
    return best
