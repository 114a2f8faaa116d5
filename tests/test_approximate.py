"""Approximate statistics against exact brute-force answers, within their stated error."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from builders import LOGISTICS, RETURN, SALE, build_tables, ledger_line
from tables_under_test import data_root
from ledgerlens import jobs
from ledgerlens.functions.text import blank_if_null
from ledgerlens.operators.ledger import report_window, typed_ledger, window_facts
from ledgerlens.plans import approximate, reports
from ledgerlens.sources.tables import LedgerTables

FOLDERS = ["sf0.001", "odd"]


def _folder(name: str) -> str:
    path = data_root() / name
    if not path.exists():
        pytest.skip(f"no {name} tables")
    return str(path)


def _exact_quantile(values: list[float], q: float) -> float:
    """Smallest v with at least q*n values <= v."""
    s = sorted(values)
    k = max(math.ceil(q * len(s) - 1e-12), 1)
    return s[k - 1]


def _rank_ok(values: list[float], got: float, q: float, rank_tol: float, rel_tol: float = 0.0) -> bool:
    exact = _exact_quantile(values, q)
    if rel_tol and math.isclose(got, exact, rel_tol=rel_tol, abs_tol=1e-9):
        return True
    s = sorted(values)
    n = len(s)
    target = max(math.ceil(q * n - 1e-12), 1)
    # Ranks the value can take: from the count below it + 1 to the count at or below it.
    below = sum(1 for v in s if v < got)
    at_or_below = sum(1 for v in s if v <= got)
    lo, hi = below + 1, max(at_or_below, below + 1)
    gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
    return gap <= rank_tol * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_barcodes_per_day_within_five_percent(spark, folder):
    path = _folder(folder)
    got = {r["op_day"]: r for r in jobs.approx_distinct_barcodes_per_day(spark, path).collect()}
    t = typed_ledger(LedgerTables.open(spark, path).operations).where(F.col("op_day").isNotNull())
    exact = t.groupBy("op_day").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct(blank_if_null("barcode")).alias("d")
    ).collect()
    assert set(got) == {r["op_day"] for r in exact}
    for r in exact:
        g = got[r["op_day"]]
        assert g["n_rows"] == r["n"]
        assert abs(g["n_barcodes_est"] - r["d"]) <= 0.05 * r["d"], r["op_day"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_are_exactly_the_large_barcodes(spark, folder):
    path = _folder(folder)
    got = {r["barcode"]: r["est_share"] for r in jobs.heavy_hitter_barcodes(spark, path).collect()}
    ops = LedgerTables.open(spark, path).operations
    total = ops.count()
    counts = {
        r["b"]: r["n"]
        for r in ops.groupBy(blank_if_null("barcode").alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    for b, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert b in got and abs(got[b] - share) <= 0.001, b
        if share < 0.005:
            assert b not in got, b
    assert len(got) == len(set(got))


def test_heavy_hitters_find_a_hot_and_a_blank_barcode(spark):
    # A made-up ledger where one barcode holds a third of the lines and NULL
    # and '' barcodes together hold 2%.
    lines = [ledger_line(i, "HOT" if i % 3 == 0 else f"b{i}", "2024-06-30") for i in range(300)]
    lines[1] = ledger_line(1, None, "2024-06-30")
    lines[2] = ledger_line(2, "", "2024-06-30")
    lines[4] = ledger_line(4, None, "2024-06-30")
    lines[5] = ledger_line(5, "", "2024-06-30")
    lines[7] = ledger_line(7, "", "2024-06-30")
    lines[8] = ledger_line(8, None, "2024-06-30")
    tables = build_tables(spark, lines)
    got = {r["barcode"]: r["est_share"] for r in approximate.heavy_hitter_barcodes(tables).collect()}
    assert set(got) == {"HOT", ""}
    assert math.isclose(got["HOT"], 100 / 300) and math.isclose(got[""], 6 / 300)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rate_quantiles_by_category_within_one_percent_of_rank(spark, folder):
    path = _folder(folder)
    tables = LedgerTables.open(spark, path)
    got = {r["subject_name"]: r for r in jobs.approx_rate_quantiles_by_category(spark, path).collect()}
    f = window_facts(tables.operations, report_window(tables.operations)).where(
        (F.col("supplier_oper_name") == SALE) & (F.col("retail") > 0) & F.col("rk").isNotNull()
    )
    values = defaultdict(list)
    for r in f.select("subject_name", "rk").collect():
        values[r["subject_name"]].append(r["rk"])
    assert set(got) == set(values)
    for cat, vs in values.items():
        g = got[cat]
        assert g["n_rows"] == len(vs)
        assert _rank_ok(vs, g["rk_p50"], 0.5, 0.01, rel_tol=0.01), cat
        assert _rank_ok(vs, g["rk_p90"], 0.9, 0.01, rel_tol=0.01), cat


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_window_commission_percentiles_within_one_percent_of_rank(spark, folder):
    path = _folder(folder)
    (row,) = jobs.approx_window_commission_percentiles(spark, path).collect()
    values = [
        r["commission_sum"]
        for r in reports.product_commission_summary(LedgerTables.open(spark, path)).select("commission_sum").collect()
    ]
    assert row["n_products"] == len(values)
    for col, q in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)]:
        assert _rank_ok(values, row[col], q, 0.01), col


def test_sampled_estimate_with_the_whole_ledger_is_exact(spark):
    path = _folder("sf0.001")
    tables = LedgerTables.open(spark, path)
    got = {
        r["subject_name"]: r
        for r in approximate.sampled_commission_estimate(tables, fraction=1.0).collect()
    }
    f = window_facts(tables.operations, report_window(tables.operations))
    exact = f.groupBy("subject_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("contribution", F.lit(0.0))).alias("s")
    ).collect()
    assert set(got) == {r["subject_name"] for r in exact}
    for r in exact:
        g = got[r["subject_name"]]
        assert g["n_sampled"] == r["n"]
        assert math.isclose(g["commission_sum_est"], r["s"], rel_tol=1e-9, abs_tol=1e-6)
        assert g["commission_sum_stderr"] == 0.0


def test_sampled_estimate_total_is_within_its_error(spark):
    # Made-up ledger: 4000 sales of one category with commission 20 each,
    # plus returns and logistics lines, so the estimate has variance.
    lines = []
    for i in range(4000):
        op = [SALE, SALE, RETURN, LOGISTICS][i % 4]
        lines.append(ledger_line(i, f"b{i % 50}", f"2024-06-{1 + i % 30:02d}", op=op,
                                 retail=100.0 + i % 7, payout=80.0))
    tables = build_tables(spark, lines)
    exact = window_facts(tables.operations, report_window(tables.operations)).agg(
        F.sum("contribution")
    ).first()[0]
    (row,) = approximate.sampled_commission_estimate(tables, fraction=0.25, seed=3).collect()
    assert 0 < row["n_sampled"] < 4000
    assert abs(row["commission_sum_est"] - exact) <= 5 * row["commission_sum_stderr"]
