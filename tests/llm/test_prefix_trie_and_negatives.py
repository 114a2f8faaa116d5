"""The conversation trie and the hard negatives against plain loops, on rows made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives as mining
from ledgerlens.llm import prefix_trie
from ledgerlens.llm.hard_negatives import MiningParameters, hard_negatives
from ledgerlens.llm.prefix_trie import conversation_trie, prefix_trie as trie_of, turn_sequences

TURNS = "conv_id long, turn long, role string, text string, n_bytes string"


def expected_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(str(conv))
    rows = []
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        rows.append((
            inside[0], len(node), members[node[:-1]][0] if node else None, len(inside),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(ends[node]).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def random_conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    rng = np.random.default_rng(seed)
    words = ["", "yes", "nö", "why?"]
    some = {int(c): [(("user", "bot")[i % 2], words[w]) for i, w in enumerate(rng.integers(0, 4, rng.integers(1, 6)))] for c in rng.permutation(120)}
    # Many copies of one conversation, which several shards share.
    return some | {c: [("user", "yes"), ("bot", "yes")] for c in range(200, 400)}


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_a_plain_one(spark, monkeypatch, seed):
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 7)
    monkeypatch.setattr(prefix_trie, "SPLITTER_TURNS", 2 if seed == 2 else 200)
    conversations = random_conversations(seed)
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    found = conversation_trie(spark.createDataFrame(rows, TURNS).repartition(5))
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, 2, "b", "x", None), (1, None, None, None, None), (1, 2, "a", "y", None), (2, 0, "", "", None), (2, 0, "", "", None), (3, 1, "ab", "c", None), (4, 1, "a", "bc", None)]
    found = conversation_trie(spark.createDataFrame(rows, TURNS))
    conversations = {1: [("", ""), ("a", "y"), ("b", "x")], 2: [("", ""), ("", "")], 3: [("ab", "c")], 4: [("a", "bc")]}
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected_trie(conversations)


def test_no_conversations_and_empty_ones(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
    sequences = turn_sequences(spark.createDataFrame([(5, 0, "a", "b", None), (7, 0, "a", "b", None)], TURNS))
    empty = sequences.withColumn("turns", F.slice("turns", 1, 0))
    assert [tuple(r) for r in trie_of(empty).collect()] == [(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,7").hexdigest())]


def expected_negatives(rows: list[tuple], every: int, p: MiningParameters) -> list[tuple]:
    vectors = [(i, label, [int(np.floor(p.scale * float(np.float32(x)))) for x in v]) for i, label, v in rows]
    found = []
    for a, label, v in vectors:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in vectors)
        for s, i in [(s, i) for s, i, other in scored if other == label and i != a][: p.positives]:
            fits = [(t, j) for t, j, other in scored if other != label and p.least_percent * -s <= 100 * -t <= p.most_percent * -s]
            found += [(a, i, k, j, -s, -t) for k, (t, j) in enumerate(fits[: p.negatives], 1)]
    return sorted(found)


VECTORS = "vec_id long, embedding array<float>, label int, score string"


@pytest.mark.parametrize("spread", [1.0, 1e12])
def test_negatives_equal_a_plain_search(spark, monkeypatch, spread):
    monkeypatch.setattr(mining, "PAGE_ROWS", 8)
    monkeypatch.setattr(mining, "FILE_ROWS", 100)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 5))
    rows = [(i, int(rng.integers(0, 3)), (spread * (centres[i % 6] + rng.normal(0, 0.3, 5))).tolist()) for i in range(400)]
    rows += [(i, i % 3, rows[0][2]) for i in range(400, 520)]  # many equal vectors
    if spread > 1:
        rows = [(i, label, v if i % 2 else [x / 1e6 for x in v]) for i, label, v in rows[:200]]
    p = MiningParameters(scale=256 if spread == 1 else 1)
    vectors = spark.createDataFrame([(i, v, label, "x") for i, label, v in rows], VECTORS)
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0, p)
    expected = [r for r in expected_negatives(rows, 10, p) if spread == 1 or max(map(abs, r[4:])) < 2**63 - 1]
    assert expected and sorted(tuple(r) for r in found.collect() if abs(r.positive_score) < 2**63 - 1) == expected


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1, ""), (1, [1.0], 1, ""), (2, [0.75, 9.0], 2, ""), (3, [0.75, None], 2, ""), (4, None, 2, ""), (5, [0.75, float("nan")], 2, ""),
            (6, [0.75, float("-inf")], 2, ""), (7, [0.75, 0.0], None, ""), (None, [0.75, 0.0], 2, "")]
    vectors = spark.createDataFrame(rows, VECTORS)
    assert [tuple(r) for r in hard_negatives(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 49152)]
    assert hard_negatives(vectors, F.col("vec_id") == 4).collect() == []
    assert hard_negatives(vectors.limit(0), F.col("vec_id") == 0).collect() == []
