"""Writers by exact round trip, upserts by replay, families against a plain union-find."""

from __future__ import annotations

import csv
import tempfile
from pathlib import Path

import pytest

from builders import build_tables, ledger_line
from helpers import assert_same_rows
from ledgerlens.operators import upserts
from ledgerlens.operators.upserts import keep_latest, read_upserted, upsert, upsert_part
from ledgerlens.plans import families

ODD_TEXT = ["plain", "", "semi;colon", 'quote " inside', "comma, inside", "line\nbreak", " padded ", "Ёлка"]


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerlens-out-")


def _report_rows(spark):
    rows = [(f"k{i:03d}", ODD_TEXT[i % len(ODD_TEXT)], float(i) / 4) for i in range(40)]
    return rows, spark.createDataFrame(rows[::-1], "key string, text string, value double")


def test_upsert_replaces_by_key_and_replays_to_the_same_table(spark):
    target = f"{_scratch()}/table"
    first = spark.createDataFrame([(i, f"v{i}", 1) for i in range(100)], "k int, v string, version int")
    second = spark.createDataFrame([(i, f"w{i}", 2) for i in range(50, 150)], "k int, v string, version int")
    upsert(spark, target, first, ["k"], "k div 20")
    upsert(spark, target, second, ["k"], "k div 20")
    want = [(i, f"v{i}", 1) for i in range(50)] + [(i, f"w{i}", 2) for i in range(50, 150)]
    assert_same_rows(read_upserted(spark, target).select("k", "v", "version").collect(), want, "upsert")
    upsert(spark, target, second, ["k"], "k div 20")
    assert_same_rows(read_upserted(spark, target).select("k", "v", "version").collect(), want, "replay")


def test_upsert_keep_latest_ignores_an_older_batch(spark):
    target = f"{_scratch()}/table"
    new = spark.createDataFrame([(i, f"new{i}", 5) for i in range(20)], "k int, v string, version int")
    old = spark.createDataFrame([(i, f"old{i}", 3) for i in range(10, 30)], "k int, v string, version int")
    combine = keep_latest(["version"], ["k"])
    upsert(spark, target, new, ["k"], "k div 8", combine)
    upsert(spark, target, old, ["k"], "k div 8", combine)
    want = [(i, f"new{i}", 5) for i in range(20)] + [(i, f"old{i}", 3) for i in range(20, 30)]
    assert_same_rows(read_upserted(spark, target).select("k", "v", "version").collect(), want, "keep latest")


def test_upsert_touches_only_its_parts_and_keeps_the_stored_layout(spark):
    target = f"{_scratch()}/table"
    upsert(spark, target, spark.range(100).selectExpr("id AS k", "'old' AS v"), ["k"], "k div 10")
    before = {f for f in Path(target).glob("bucket=*/*.parquet")}
    # Another expression must not spread keys over two places.
    upsert(spark, target, spark.range(30, 35).selectExpr("id AS k", "'new' AS v"), ["k"], "k % 7")
    assert {f.parent.name for f in before - set(Path(target).glob("bucket=*/*.parquet"))} == {"bucket=3"}
    got = [(r["k"], r["v"]) for r in read_upserted(spark, target).collect()]
    assert_same_rows(got, [(k, "new" if 30 <= k < 35 else "old") for k in range(100)], "one row per key")


def test_upsert_cut_short_while_replacing_loses_nothing(spark, monkeypatch):
    target = f"{_scratch()}/table"
    upsert(spark, target, spark.range(20).selectExpr("id AS k", "'old' AS v"), ["k"], "k div 10")

    def crash(*_):
        # The worst moment: the old part is gone, the new one not yet there.
        for part in Path(target).glob("bucket=1/*"):
            part.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(upserts, "_replace_parts", crash)
        with pytest.raises(KeyboardInterrupt):
            upsert(spark, target, spark.range(15, 25).selectExpr("id AS k", "'new' AS v"), ["k"], "k div 10")
    got = [(r["k"], r["v"]) for r in read_upserted(spark, target).collect()]
    assert_same_rows(got, [(k, "old" if k < 15 else "new") for k in range(25)], "finished merge")


# Made-up lines (k, version, v): keys in no order; 7 and NULL come again, 5 comes twice at once, 9 comes late.
UNORDERED = [
    [(90, 1, "a"), (7, 1, "b"), (9, 3, "c")],
    [(3, 2, "d"), (5, 2, "e"), (5, 3, "f"), (5, 3, "f"), (None, 2, "g")],
    [(7, 4, "h"), (None, 4, "i"), (9, 2, "j"), (4, 4, "k")],
]
CURRENT = [(90, 1, "a"), (9, 3, "c"), (3, 2, "d"), (5, 3, "f"), (7, 4, "h"), (None, 4, "i"), (4, 4, "k")]


def _merge_unordered(spark, target, n):
    batch = spark.createDataFrame(UNORDERED[n], "k long, version int, v string")
    upsert_part(spark, target, batch, ["k"], n, keep_latest(["version"], ["k"]))


@pytest.mark.parametrize("most_sent", [upserts.MOST_SENT, 0])
def test_unordered_keys_keep_their_latest_row_after_any_replay(spark, monkeypatch, most_sent):
    monkeypatch.setattr(upserts, "MOST_SENT", most_sent)
    target = f"{_scratch()}/table"
    for n in (0, 1, 1, 2, 0):
        _merge_unordered(spark, target, n)
    assert_same_rows(read_upserted(spark, target).select("k", "version", "v").collect(), CURRENT, "latest rows")


@pytest.mark.parametrize("fails_at", [1, 2])
def test_merge_of_unordered_keys_cut_short_is_completed(spark, monkeypatch, fails_at):
    target = f"{_scratch()}/table"
    _merge_unordered(spark, target, 0)
    _merge_unordered(spark, target, 1)
    replace, calls = upserts._replace_parts, []

    def crash(*merge):
        calls.append(merge)
        if len(calls) == fails_at:
            raise KeyboardInterrupt
        replace(*merge)

    with monkeypatch.context() as patched:
        patched.setattr(upserts, "_replace_parts", crash)
        with pytest.raises(KeyboardInterrupt):
            _merge_unordered(spark, target, 2)
    keys = [r["k"] for r in read_upserted(spark, target).collect()]
    assert len(keys) == len(set(keys)) and {90, 7, 9, 3, 5, None} <= set(keys)
    _merge_unordered(spark, target, 2)
    assert_same_rows(read_upserted(spark, target).select("k", "version", "v").collect(), CURRENT, "completed")


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for b, g in edges:
        if g in by_group:
            ra, rb = find(b), find(by_group[g])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            by_group[g] = b
    return {n: find(n) for n in nodes}


def test_families_match_a_union_find_over_a_long_chain(spark):
    # Made-up exports: barcodes c00..c15 form one chain, linked alternately by
    # a shared product (barcode map) and a shared listing (ledger), so the
    # labels need many rounds; a star of 30 variants shares one product;
    # blank barcodes and blank groups link nothing.
    match, lines = [], []
    chain = [f"c{i:02d}" for i in range(16)]
    for i in range(0, 15, 2):
        match += [(len(match), chain[i], f"Q{i}", ""), (len(match) + 1, chain[i + 1], f"Q{i}", "")]
    for i in range(1, 15, 2):
        lines += [ledger_line(len(lines), chain[i], "2024-06-30", nm_id=f"N{i}"),
                  ledger_line(len(lines) + 1, chain[i + 1], "2024-06-30", nm_id=f"N{i}")]
    star = [f"s{i:02d}" for i in range(30)]
    match += [(len(match) + i, b, "STAR", "") for i, b in enumerate(star)]
    match += [(900, "lonely", "", ""), (901, "", "Q0", ""), (902, None, "Q2", "")]
    lines += [ledger_line(903, "", "2024-06-30", nm_id="N1"), ledger_line(904, "x1", "2024-06-30", nm_id=None),
              ledger_line(905, "x2", "2024-06-30", nm_id="")]
    tables = build_tables(spark, lines, match)

    got = {r["barcode"]: (r["family"], r["family_size"])
           for r in families.product_family_components(tables).collect()}
    nodes = set(chain) | set(star) | {"lonely", "x1", "x2"}
    edges = [(b, "qr:" + q) for _, b, q, _ in match if b and q] + [
        (ln[3], "nm:" + ln[4]) for ln in lines if ln[3] and ln[4]
    ]
    labels = _union_find(sorted(nodes), edges)
    sizes = {}
    for lab in labels.values():
        sizes[lab] = sizes.get(lab, 0) + 1
    assert got == {n: (labels[n], sizes[labels[n]]) for n in nodes}
    assert got["c15"] == ("c00", 16) and got["s29"] == ("s00", 30) and got["lonely"] == ("lonely", 1)
