"""Byte-pair encodings of all prefixes of a word in one pass of an automaton.

A token sequence is what merging by rank makes of a text exactly if the same
holds for each two neighbours in it. So the encoding of a prefix is found from
those of shorter prefixes: its last token is the one that may follow the last
token of what stands before it. An Aho-Corasick automaton over the vocabulary
walks the text once; at each character its output links list the tokens that
end there, longest first.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick

CACHED_PAIRS = 2_000_000
#: Bits that a token's number takes.
SHIFT = 20


class MergeTables:
    """Encodings under one vocabulary of characters' strings.

    rank gives the order in which two neighbouring strings are merged, lowest
    first, or None if they never are. All single characters of a text must be
    in the vocabulary.
    """

    def __init__(self, tokens: list[str], rank: Callable[[str, str], float | None]):
        self.tokens, self.rank = tokens, rank
        self.automaton = ahocorasick.Automaton()
        for number, token in enumerate(tokens):
            self.automaton.add_word(token, (number, len(token)))
        self.automaton.make_automaton()
        self.start = len(tokens)  # stands before the first token
        self.pairs: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """The text's tokens by merging step by step, the rule that the tables are derived from."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(rank, i) for i, pair in enumerate(zip(parts, parts[1:])) if (rank := self.rank(*pair)) is not None]
            if not ranked:
                break
            at = min(ranked)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, key: int) -> bool:
        """Whether merging leaves two tokens as they are; key: the first one's number shifted, plus the second's."""
        first, second = key >> SHIFT, key & (1 << SHIFT) - 1
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs.clear()
        whole = [self.tokens[n] for n in (first, second) if n != self.start]
        self.pairs[key] = found = self.merged("".join(whole)) == whole
        return found

    def _walk(self, text: str) -> tuple[list[int], list[int]]:
        """Token count and last token (shifted) of the prefix that ends at each character; the empty one comes last."""
        counts, last, known = [0] * (len(text) + 1), [self.start << SHIFT] * (len(text) + 1), self.pairs.get
        for at, (number, length) in self.automaton.iter(text):
            if not counts[at]:
                before = at - length
                key = last[before] + number
                fits = known(key)
                if fits or fits is None and self._may_follow(key):
                    counts[at], last[at] = counts[before] + 1, number << SHIFT
        return counts, last

    def prefixes(self, text: str) -> list[int]:
        """How many tokens each prefix has, the empty one first."""
        counts, _ = self._walk(text)
        return [0, *counts[:-1]]

    def count(self, text: str) -> int:
        """How many tokens a text of at least one character has."""
        return self._walk(text)[0][-2]

    def encode(self, text: str) -> list[int]:
        """Numbers of the text's tokens, read back from its end."""
        _, last = self._walk(text)
        found, at = [], len(text) - 1
        while at >= 0:
            number = last[at] >> SHIFT
            found.append(number)
            at -= len(self.tokens[number])
        return found[::-1]
