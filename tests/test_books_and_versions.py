"""Month closes, shared charges, catalogue versions, rate levels and report comparison, on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import LOGISTICS, SALE, build_tables, ledger_line
from helpers import assert_same_rows
from ledgerlens.plans import books, catalogue, comparison
from ledgerlens.plans.levels import commission_level_periods, level_starts
from ledgerlens.sources.tables import SCHEMAS


def loaded(line: tuple, at: str) -> tuple:
    return (*line[:-1], dt.datetime.fromisoformat(f"{at}+00:00"))


def months(rows) -> list[tuple]:
    return sorted((r.booked_month.month, r.op_month.month, r.n_rows, r.retail_sum) for r in rows)


def test_closed_months_stay_as_they_were(spark, tmp_path):
    path = str(tmp_path)
    lines = [
        loaded(ledger_line(1, "a", "2024-01-31", retail=10.0), "2024-02-09 23:59:59"),
        loaded(ledger_line(2, "a", "2024-01-31", retail=20.0), "2024-02-10 00:00:00"),  # January has just closed
        loaded(ledger_line(3, "a", "2024-02-01", retail=None), "2024-02-11 00:00:00"),
        loaded(ledger_line(4, "a", None), "2024-02-11 00:00:00"),
    ]
    first = books.ledger_month_close(build_tables(spark, lines), path)
    assert months(first.collect()) == [(1, 1, 1, 10.0), (2, 1, 1, 20.0), (2, 2, 1, 0.0)]
    again = books.ledger_month_close(build_tables(spark, lines), path)
    assert months(again.collect()) == [(1, 1, 1, 10.0), (2, 1, 1, 20.0), (2, 2, 1, 0.0)]
    # The January line has been changed since; February is still open, and a January line comes in April.
    lines[0] = loaded(ledger_line(1, "a", "2024-01-31", retail=99.0), "2024-02-09 00:00:00")
    lines += [loaded(ledger_line(5, "a", "2024-02-03", retail=5.0), "2024-03-09 00:00:00"), loaded(ledger_line(6, "a", "2024-01-03", retail=7.0), "2024-04-20 00:00:00")]
    later = books.ledger_month_close(build_tables(spark, lines), path)
    assert months(later.collect()) == [(1, 1, 1, 10.0), (2, 1, 1, 20.0), (2, 2, 2, 5.0), (4, 1, 1, 7.0)]


def test_month_close_of_an_empty_ledger(spark, tmp_path):
    assert books.ledger_month_close(build_tables(spark, []), str(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="close_day"):
        books.ledger_month_close(build_tables(spark, []), str(tmp_path), close_day=31)


def test_shares_add_up_and_months_without_sales_are_named(spark, tmp_path, caplog):
    lines = [ledger_line(i, q, "2024-01-05", SALE, retail=10.0) for i, q in enumerate("abc")] + [
        ledger_line(10, None, "2024-01-07", LOGISTICS, payout=0.50),
        ledger_line(11, "", "2024-01-08", "Штраф", payout=0.50),
        ledger_line(12, "a", "2024-01-08", "Штраф", payout=9.0),  # names a barcode
        ledger_line(13, "", "2024-02-08", "Хранение", payout=3.0),
        ledger_line(14, "a", "2024-03-08", SALE, retail=1.0),
        ledger_line(15, "a", "2024-04-08", SALE, retail=1.0), ledger_line(16, "b", "2024-04-08", SALE, retail=2.0),
        ledger_line(17, "", "2024-04-08", LOGISTICS, payout=-1.0),
    ]
    tables = build_tables(spark, lines, [(i, q, q, "") for i, q in enumerate("abc")])
    found = books.shared_charges_by_product(tables, path=str(tmp_path))
    assert sorted((r.month.month, r.qr, r.shared_charge) for r in found.collect()) == [
        (1, "a", Decimal("0.34")), (1, "b", Decimal("0.33")), (1, "c", Decimal("0.33")),
        (3, "a", Decimal("0.00")), (4, "a", Decimal("-0.33")), (4, "b", Decimal("-0.67")),
    ]
    assert [(r.month.month, r.charges) for r in spark.read.parquet(str(tmp_path)).collect()] == [(2, Decimal("3.00"))]
    assert "2024-02" in caplog.text


def test_amounts_round_as_exact_decimals(spark):
    from ledgerlens.functions.parsing import parse_cents

    texts = {"1,005": 101, "-1,005": -101, "2.675": 268, " 7 ": 700, "1e2": 10_000, "1 000": None, "": None, None: None, "1e40": None}
    rows = spark.createDataFrame([(t,) for t in texts], "x string").select("x", parse_cents("x").alias("cents"))
    assert {r.x: r.cents for r in rows.collect()} == texts


def test_catalogue_versions_follow_the_exports(spark, tmp_path):
    path = str(tmp_path)
    product = lambda row, qr, name: (row, qr, "2020-01-01", "S", "Mugs", name, None)
    days = [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]
    exports = [
        [product(1, "a", "old"), product(2, "b", "same"), product(3, "c", "goes"), product(0, "a", "first row")],
        [product(1, "a", "new"), product(2, "b", "same"), product(3, None, "blank id")],
        [product(5, "a", "new"), product(6, "b", "same"), product(7, "", "blank id")],
        [product(1, "a", "new"), product(2, "b", "same"), product(3, "c", "goes")],
    ]
    frames = [spark.createDataFrame(rows, SCHEMAS["products"]) for rows in exports]
    for day, frame in zip(days, frames):
        catalogue.apply_catalogue_export(spark, path, frame, day)
    expected = [
        ("a", days[0], days[1], "first row"), ("a", days[1], None, "new"), ("b", days[0], None, "same"),
        ("c", days[0], days[1], "goes"), ("c", days[3], None, "goes"), ("", days[1], days[3], "blank id"),
    ]
    versions = lambda: catalogue.catalogue_history(spark, path).select("qr", "valid_from", "valid_to", "product").collect()
    assert_same_rows(versions(), expected)
    catalogue.apply_catalogue_export(spark, path, frames[3], days[3])
    assert_same_rows(versions(), expected)
    with pytest.raises(ValueError, match="too late"):
        catalogue.apply_catalogue_export(spark, path, frames[0], days[0])
    with pytest.raises(ValueError, match="other rows"):
        catalogue.apply_catalogue_export(spark, path, frames[0], days[3])
    assert_same_rows(versions(), expected)


def best_split(values: np.ndarray, shortest: int, strictness: float) -> tuple[float, list[int]]:
    """The best split by trying them all."""
    n = len(values)
    price = strictness * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    found = []
    for k in range(n // shortest):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) >= shortest:
                spread = sum(((part := values[a:b]) - part.mean()) @ (part - part.mean()) for a, b in zip(edges, edges[1:]))
                found.append((round(spread + price * k, 9), k, edges[:-1]))
    return min(found)[0], min(found)[2]


def test_levels_equal_the_best_of_all_splits():
    rng = np.random.default_rng(4)
    several = 0
    for n in [6, 7, 9, 12, 14, 15] * 6:
        values = rng.normal(20, 1, n) + np.repeat(rng.choice([0, 6, 9], 5), 3)[:n]
        starts = level_starts(values, 3, 1.0)
        assert starts == best_split(values, 3, 1.0)[1]
        several += len(starts) > 1
    assert several > 5
    assert level_starts(np.full(40, 0.1), 7, 3.0) == [0]
    assert level_starts(np.array([5.0]), 7, 3.0) == [0]


def test_level_periods_of_a_category(spark):
    rates = [10.0, 12.0] * 6 + [30.0, 32.0] * 6
    lines = [ledger_line(i, "a", f"2024-01-{i + 1:02}", retail=100.0, payout=100 - r) for i, r in enumerate(rates)]
    lines += [ledger_line(50, "a", "2024-01-01", subject=None), ledger_line(51, "a", "2024-01-02", LOGISTICS), ledger_line(52, "b", "2024-01-09", subject="Mugs", payout=None)]
    found = commission_level_periods(build_tables(spark, lines)).collect()
    day = lambda n: dt.date(2024, 1, n)
    assert_same_rows(found, [("Shirts", day(1), day(12), 12, 11.0, None), ("Shirts", day(13), day(24), 12, 31.0, 20.0)])


def test_report_comparison_goes_by_key_and_column_name(spark):
    old = spark.createDataFrame([("a", 1.0, 5.0, 9.0), ("b", 1.0, None, 0.0), ("gone", 1.0, 1.0, 1.0)], "qr string, x double, y double, z double")
    new = spark.createDataFrame([("a", 5.0, 2.0, 7.0), ("b", 0.0, 1.0 + 1e-9, 7.0), ("here", 1.0, 1.0, 1.0)], "qr string, y double, x double, w double")
    found = comparison.changed_cells(old, new, "qr")
    expected = [
        ("a", "x", "changed", 1.0, 2.0), ("b", "y", "changed", None, 0.0), ("gone", "", "removed", None, None), ("here", "", "added", None, None),
    ]
    assert_same_rows(found.collect(), expected)
    assert comparison.changed_cells(new, new, "qr").collect() == []
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert_same_rows(comparison.changed_cells(new, old, "qr").collect(), [(q, c, swapped[k], b, a) for q, c, k, a, b in expected])


def test_report_of_a_ledger_without_days_is_empty(spark):
    match = [(1, "a", "q", "")]
    empty, full = build_tables(spark, [], match), build_tables(spark, [ledger_line(1, "a", "2024-01-01"), ledger_line(2, "zz", "2024-01-01")], match)
    assert_same_rows(comparison.report_changes(empty, full).collect(), [("q", "", "added", None, None)])
    assert comparison.report_changes(empty, empty).collect() == []
    half = full.with_frame("operations", full.operations.withColumn("ppvz_for_pay", F.lit("40")))
    assert {(r.column_name, r.new_value - r.old_value) for r in comparison.report_changes(full, half).collect()} >= {("commission_sum", 40.0)}
