"""SentencePiece encoding with unigram models, where the pieces with the highest sum of scores win.

One pass of the Aho-Corasick automaton over a text drives Viterbi's search. At
each character its output links list the pieces that end there, and each one
may improve the best score of the text up to that place.
"""

from __future__ import annotations

from array import array

import sentencepiece

from ledgerlens.llm.pieces import PieceCodec

#: A character without a piece of its own scores this much below the lowest piece.
UNKNOWN_PENALTY = 10.0


class UnigramCodec(PieceCodec):
    """Like :class:`PieceCodec`, for models of the unigram kind with byte fallback.

    Scores are added in double precision; the longer last piece wins if two sums are equal.
    """

    def __init__(self, model: bytes):
        super().__init__(model)
        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.scores = [known.get_score(i) for i in self.ids]
        self.unknown_score = min(self.scores) - UNKNOWN_PENALTY

    def __reduce__(self):
        return UnigramCodec, (self.model,)

    def _encode(self, marked: str) -> bytes:
        end, scores, tokens = len(marked), self.scores, self.tables.tokens
        best, last = [0.0] + [float("-inf")] * end, [-1] * (end + 1)
        lone = [i for i, c in enumerate(marked) if c not in self.characters]
        next_lone = 0

        def pass_lone(before: int) -> int:
            """Let characters without a piece stand alone, as bytes; returns the first that isn't reached yet."""
            at = next_lone
            while at < len(lone) and lone[at] < before:
                if best[lone[at]] + self.unknown_score > best[lone[at] + 1]:
                    best[lone[at] + 1], last[lone[at] + 1] = best[lone[at]] + self.unknown_score, -1
                at += 1
            return at

        for at, (number, length) in self.tables.automaton.iter(marked):
            next_lone = pass_lone(at)
            if (score := best[at + 1 - length] + scores[number]) > best[at + 1]:
                best[at + 1], last[at + 1] = score, number
        pass_lone(end)
        found: list[int] = []
        while end:
            if last[end] < 0:
                found += (self.bytes[b] for b in reversed(marked[end - 1].encode("utf-8", "surrogatepass")))
                end -= 1
            else:
                found.append(self.ids[last[end]])
                end -= len(tokens[last[end]])
        return array("i", found[::-1]).tobytes()
