"""Near duplicates, leaked passages, license statements and shards, against brute force on made-up texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import simhash
from ledgerlens.llm.decontaminate import leaks
from ledgerlens.llm.licenses import TEMPLATES, TEXT_WINDOW, license_matches, license_texts, text_parts, winnow
from ledgerlens.llm.passages import PassageIndex, align
from ledgerlens.llm.shards import jump_hash, shard_of, with_slots


def words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 7))) for _ in range(n)]


def test_fingerprint_counts_bits_of_all_shingles():
    text = "The cat\tsat on THE cat  sat on\vit"
    tokens = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i : i + 3]), 42) for i in range(len(tokens) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text) % 2**64 == expected
    assert simhash.simhash("Two words") % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


@pytest.mark.parametrize("parts, tile", [(1, 16), (2, 512), (4, 8)])
def test_tiles_find_what_comparing_all_pairs_finds(spark, monkeypatch, parts, tile):
    monkeypatch.setattr(simhash, "_parts", lambda n: parts)
    monkeypatch.setattr(simhash, "TILE", tile)
    draw = random.Random(parts)
    prints = {draw.getrandbits(64) for _ in range(150)}
    for _ in range(250):  # chains of close ones, over the sign bit too
        prints.add(draw.choice(sorted(prints)) ^ sum({1 << draw.choice([63, *range(64)]) for _ in range(draw.randint(1, 3))}))
    signed = sorted(p - (p >> 63 << 64) for p in prints)
    expected = {p: p for p in signed}
    close = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 3]
    for _ in signed:
        before = dict(expected)
        for a, b in close:
            expected[a] = expected[b] = min(expected[a], expected[b])
        if before == expected:
            break
    links = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "print long"))
    found = {r.node: r.component for r in simhash.connected_components(links, "a", "b").collect()}
    assert {p: found.get(p, p) for p in signed} == expected


def test_groups_cover_copies_missing_and_empty_texts(spark):
    text = " ".join(words(random.Random(1), 80))
    rows = [(5, text, "s"), (3, text.upper(), None), (9, None, "s"), (7, "", "s"), (1, "something else", "s")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    assert {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(documents).collect()} == {5: 3, 3: 3, 9: 7, 7: 7, 1: 1}
    assert simhash.near_duplicate_groups(documents.limit(0)).count() == 0


def test_alignment_score_equals_the_full_table():
    draw = random.Random(4)
    for _ in range(60):
        a, b = ([draw.randint(1, 5) for _ in range(draw.randint(1, 14))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in np.ndindex(len(a), len(b)):
            onward = table[i, j] + (2 if a[i] == b[j] else -1)
            table[i + 1, j + 1] = max(0, onward, table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert align(np.array(a), np.array(b), -len(a), len(b))[0] == table.max()


def test_copied_and_edited_items_are_found_and_others_left(spark):
    draw = random.Random(2)
    items = [words(draw, 40) for _ in range(5)]
    edited = [w if i % 8 else "changed" for i, w in enumerate(items[1])]
    around = lambda middle: " ".join([*words(draw, 60), *middle, *words(draw, 60)])
    rows = [(0, around(items[0])), (1, around(edited).upper()), (2, around([])), (3, around(items[2][:9])), (4, None), (5, "")]
    rows += [(10 + i, around([*items[3], "and", *items[4]])) for i in range(30)]  # frequent leaks stay leaks
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks(documents, benchmark).collect()}
    assert found == {(0, 0), (1, 1)} | {(10 + i, k) for i in range(30) for k in (3, 4)}
    assert leaks(documents, benchmark.limit(0)).count() == leaks(documents.limit(0), benchmark).count() == 0


def test_scores_of_much_edited_copies_equal_a_full_alignment(spark):
    draw = random.Random(3)
    items = [words(draw, n) for n in (15, 24, 40, 40, 40, 40)]
    copies = []
    for item, every in zip(items, (5, 3, 3, 4, 5, 6)):
        copies.append([w for i, w in enumerate(item, 1) if i % every])
        copies.append(["changed" if i % every == 0 else w for i, w in enumerate(item, 1)])
    copies.append([w for pair in zip(items[2], words(draw, 40)) for w in pair])
    texts = [[*words(draw, 50), *copy, *words(draw, 50)] for copy in copies]
    numbers = {w: i for i, w in enumerate({w for t in [*texts, *items] for w in t}, 1)}
    numbered = lambda text: np.array([numbers[w] for w in text])
    expected = {}
    for doc, text in enumerate(texts):
        for number, item in enumerate(items):
            score = align(numbered(item), numbered(text), -len(item), len(text))[0] / (2 * len(item))
            if score >= 0.5:
                expected[doc, number] = score
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id): r.score for r in leaks(documents, benchmark).collect()} == expected
    assert len(expected) == len(copies)


def test_license_spans_hold_the_statement(spark):
    text = "Some words first.\n" + TEMPLATES["MIT"] + " More, and again: " + TEMPLATES["GPL-3.0"].replace("work", "small work")
    documents = spark.createDataFrame([(1, text), (2, "Licensed under no terms at all."), (3, None)], "doc_id long, text string")
    found = {r.license: (r.doc_id, text[r.span_start : r.span_end]) for r in license_matches(documents).collect()}
    assert found["MIT"] == (1, TEMPLATES["MIT"]) and found["GPL-3.0"][1].endswith("version 3.") and len(found) == 2


def test_statements_of_other_versions_and_licenses_are_not_mixed_up(spark):
    statements = [
        "This work is licensed under the GNU General Public License, version 2.",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Released under the ISC License.",
        "Licensed under the Apache License, Version 2",
    ]
    wrong = {0: "GPL-3.0", 1: "GPL-3.0", 2: "Apache-2.0", 3: "CC-BY-NC-4.0", 4: "MIT"}
    documents = spark.createDataFrame([(i, f"Some words. {s} And more.") for i, s in enumerate(statements)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_matches(documents).collect()}
    assert not found & set(wrong.items()) and (5, "Apache-2.0") in found


def test_whole_license_texts_are_found_with_their_coverage(spark):
    texts = license_texts()
    names = sorted(texts)
    rows = [(i, f"Some words first. {texts[n]} More words.") for i, n in enumerate(names)]
    mit = texts["MIT text"]
    rows.append((100, mit[mit.index("The above copyright") :]))
    rows.append((101, texts["GPL-3.0 text"].replace("GNU General", "GNU Affero General")))  # made up, much like the AGPL
    found = {}
    for r in license_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found.setdefault(r.doc_id, []).append((r.license, r.coverage))
    for i, name in enumerate(names):
        assert [n for n, _ in found[i]] == [name] and found[i][0][1] > 0.99, (name, found[i])
    assert found[100][0][0] == "MIT text" and 0.5 < found[100][0][1] < 0.8
    assert "GPL-3.0 text" not in {n for n, _ in found.get(101, [])}


@pytest.mark.parametrize("name", ["MIT text", "ISC text", "BSD-3-Clause text", "Apache-2.0 notice", "GPL-2.0 text"])
def test_every_copy_of_a_license_text_is_found(spark, name):
    text = license_texts()[name].strip()
    rows, expected = [], {}
    for doc, between in enumerate(["\n", " Library two, by someone else.\n\n", " ".join(["", *words(random.Random(1), 70), ""])]):
        for copies in (2, 3):
            content, spans = "Third-party notices.\n", []
            for _ in range(copies):
                spans.append((len(content), len(content) + len(text)))
                content += text + between
            rows.append((10 * doc + copies, content))
            expected[10 * doc + copies] = spans
    found = {}
    for r in license_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r.license == name and r.coverage > 0.99
        found.setdefault(r.doc_id, []).append((r.span_start, r.span_end))
    near = lambda a, b: all(abs(x - y) < 12 for p, q in zip(a, b, strict=True) for x, y in zip(p, q))  # signs at the ends don't count
    assert found.keys() == expected.keys() and all(near(sorted(found[d]), spans) for d, spans in expected.items())


def test_parts_of_texts_equal_an_alignment_everywhere():
    draw = random.Random(8)
    texts = [words(draw, 120) for _ in range(4)]
    index = PassageIndex(map(" ".join, texts))
    index.choose(lambda keys: winnow(keys, TEXT_WINDOW))
    content, expected = words(draw, 40), []
    for number in (0, 1, 1, 3, 0):
        kept = [*texts[number][:50], *texts[number][50 + 15 * (number == 1) :]]  # text 1 lacks a passage
        copy = ["changed" if i % 17 == 9 else w for i, w in enumerate(kept)]
        copy[70:70] = ["more"] * (number == 3) * 8
        full = align(index.passages[number], index.read(" ".join(copy))[0], -120, len(copy))
        expected.append((number, full[1], len(content) + full[2], len(content) + full[3]))
        content += copy + words(draw, 9)
    parts = text_parts(index, index.read(" ".join(content))[0])
    assert sorted(p[:4] for p in parts) == sorted(expected)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = np.arange(-5000, 5000)
    now, grown = jump_hash(keys, 40), jump_hash(keys, 41)
    assert ((now == grown) | (grown == 40)).all() and 0.01 < (grown == 40).mean() < 0.04
    assert np.bincount(now, minlength=40).min() > 150
    rows = spark.range(1000).select("id", F.lit("x").alias("slot")).union(spark.createDataFrame([(None, "x"), (7, "y")], "id long, slot string"))
    placed = with_slots(rows.withColumn("shard", shard_of(F.col("id"), 4)), "shard", ["id"]).collect()
    for shard in range(4):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == [*range(len(slots))]
    assert len(placed) == 1002
