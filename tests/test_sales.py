"""Dated costs, pauses in sales and revenue classes against plain loops over ledgers made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from builders import LOGISTICS, RETURN, SALE, build_tables, ledger_line
from helpers import assert_same_rows
from ledgerlens.operators.history import with_total_before, with_value_in_force
from ledgerlens.plans import sales

FIRST = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(days=n)


@pytest.mark.parametrize("seed", [1, 2])
def test_margin_takes_the_cost_in_force(spark, seed):
    rng = random.Random(seed)
    lines = [(f"b{rng.randrange(5)}", day(rng.randrange(90)), rng.choice([SALE, SALE, RETURN, LOGISTICS]), rng.randrange(1, 90)) for _ in range(400)]
    costs = [(f"b{rng.randrange(4)}", day(rng.randrange(-5, 90)), float(rng.randrange(1, 50))) for _ in range(60)]
    costs += [(b, s, c + 1) for b, s, c in costs[:9]]  # two costs from one day: the greater counts
    match = [("b0", "q0"), ("b1", "q0"), ("b1", "q1"), ("b2", "q1"), ("b3", "q3"), ("b4", "q4")]
    expected = defaultdict(lambda: [0.0, 0.0, 0.0, 0])
    for barcode, at, op, payout in lines:
        started = [(s, c) for b, s, c in costs if b == barcode and s <= at]
        for qr in [q for b, q in match if b == barcode]:
            sums, sign = expected[qr, at.replace(day=1)], {SALE: 1, RETURN: -1, LOGISTICS: 0}[op]
            sums[0] += sign * payout
            sums[1] += payout * (op == LOGISTICS)
            sums[2] += sign * max(started)[1] if started else 0
            sums[3] += op != LOGISTICS and not started
    tables = build_tables(
        spark, [ledger_line(i, b, str(at), op, payout=float(p)) for i, (b, at, op, p) in enumerate(lines)],
        [(i, b, q, "") for i, (b, q) in enumerate(match)],
    )
    rng.shuffle(costs)
    listed = spark.createDataFrame([*costs, ("b0", None, 7.0), ("b0", day(1), None)], "barcode string, start date, cost double")
    found = sales.monthly_margin_with_dated_costs(tables, listed)
    assert_same_rows(found.collect(), [(*k, p, g, c, p - g - c, n) for k, (p, g, c, n) in expected.items()])


def test_value_in_force_keeps_every_row_and_column(spark):
    rows = spark.createDataFrame([("a", day(3), 1), ("a", day(3), 1), ("a", None, 2), (None, day(3), 3), ("b", day(0), 4)], "k string, d date, x int")
    dated = spark.createDataFrame([("a", day(3), "new"), ("a", day(1), "old"), (None, day(1), "none"), ("b", day(1), "late")], "k string, s date, v string")
    found = with_value_in_force(rows, dated, "k", "d", "s", "v")
    assert found.columns == ["k", "d", "x", "v"]
    assert sorted((r.x, r.v) for r in found.collect()) == [(1, "new"), (1, "new"), (2, None), (3, "none"), (4, None)]


@pytest.mark.parametrize("seed", [3, 4])
def test_gaps_equal_a_plain_loop(spark, seed):
    rng = random.Random(seed)
    sold = {(f"b{i}", day(n)) for i in range(8) for n in range(120) if rng.random() < (n // 9 % 3 > 0) * (i + 1) / 8}
    lines = [(b, d, SALE) for b, d in sold for _ in range(rng.randrange(1, 3))] + [("b0", day(130), RETURN), ("", day(1), SALE), (None, day(2), SALE)]
    expected = []
    for barcode in {b for b, _ in sold}:
        days = sorted(d for b, d in sold if b == barcode)
        for at, following in zip(days, [*days[1:], None]):
            end = following - dt.timedelta(days=1) if following else day(130)
            before = sum(at - dt.timedelta(days=30) < d <= at for d in days)
            if (end - at).days >= 7 and before >= 10:
                expected.append((barcode, at + dt.timedelta(days=1), end, (end - at).days, before, following is None))
    tables = build_tables(spark, [ledger_line(i, b, f"{d} 10:00:00", op) for i, (b, d, op) in enumerate(lines)])
    assert expected and {True, False} == {r[-1] for r in expected}
    assert_same_rows(sales.sales_gap_periods(tables).collect(), expected)


def test_running_total_goes_on_across_partitions(spark):
    rng = random.Random(5)
    values = [(i, rng.choice([0, 0, 1, 1, 1, 5])) for i in range(500)]  # many ties, told apart by the id
    rows = spark.createDataFrame(values, "id long, x long").repartition(7)
    found = with_total_before(rows, [F.desc("x"), F.asc("id")], "x", "before").collect()
    ordered = sorted(found, key=lambda r: (-r.x, r.id))
    assert len(ordered) == 500 and all(r.before == sum(o.x for o in ordered[:i]) for i, r in enumerate(ordered))
    assert with_total_before(rows.limit(0), [F.asc("id")], "x", "before").collect() == []


def test_classes_follow_the_share_of_earlier_products(spark):
    revenue = {"a": 60.0, "b": 20.0, "c": 10.0, "d": 10.0, "e": -5.0, "f": 0.0}
    lines = [ledger_line(i, q, "2024-03-01", SALE if x >= 0 else RETURN, retail=abs(x)) for i, (q, x) in enumerate(revenue.items())]
    tables = build_tables(spark, [*lines, ledger_line(9, "g", "2024-03-01", LOGISTICS)], [(i, q, q, "") for i, q in enumerate("abcdefg")])
    found = sales.product_abc_classes(tables).collect()
    assert_same_rows(found, [
        ("a", 60.0, 0.6, "A"), ("b", 20.0, 0.8, "A"), ("c", 10.0, 0.9, "B"), ("d", 10.0, 1.0, "B"),
        ("e", -5.0, 1.0, "C"), ("f", 0.0, 1.0, "C"), ("g", 0.0, 1.0, "C"),
    ])
    only_returns = build_tables(spark, [ledger_line(1, "a", "2024-03-01", RETURN)], [(1, "a", "a", "")])
    assert_same_rows(sales.product_abc_classes(only_returns).collect(), [("a", -100.0, None, "C")])
