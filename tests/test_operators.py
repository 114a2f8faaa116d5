"""Core operators against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import LOGISTICS, build_tables, ledger_line
from ledgerlens.functions.parsing import try_parse_day
from ledgerlens.operators.ledger import ReportWindow, report_window, window_rows
from ledgerlens.operators.lookups import first_per_key


def test_first_per_key_takes_the_least_order_even_for_a_hot_key(spark):
    rng = random.Random(5)
    rows = []
    for rid in range(3000):
        key = "H" if rid % 3 == 0 else rng.choice(["a", "b", "", None])
        rows.append((key, rid, rng.choice(["x", "", None, "y"]), rng.randint(-5, 5)))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, row_id long, t string, v int").repartition(8)
    got = {r["k"]: tuple(r)[1:] for r in first_per_key(df, ["k"], ["row_id"], ["t", "v"], count_as="n").collect()}
    want = {}
    for k, rid, t, v in rows:
        if k not in want or rid < want[k][0]:
            want[k] = (rid, t, v, 0)
    for k, n in ((k, sum(1 for r in rows if r[0] == k)) for k in want):
        want[k] = (*want[k][:3], n)
    assert got == want


DATE_TEXTS = [
    "2024-06-01", "2024-05-31", "2024-06-30", "2024-07-01", " 2024-06-15", "\t2024-06-15",
    "2024-06-30 23:59:59", "2024-06-30T23:30:00+05:00", "2024-05-31T23:59:59Z", "", None,
]


def test_text_prefilter_keeps_every_row_the_window_contains(spark):
    w = ReportWindow(dt.date(2024, 6, 30))
    df = spark.createDataFrame([(t,) for t in DATE_TEXTS], "rr_dt string")
    rows = df.select(
        "rr_dt", w.contains(try_parse_day("rr_dt")).alias("inside"), w.text_prefilter().alias("kept")
    ).collect()
    for r in rows:
        if r["inside"]:
            assert r["kept"], r["rr_dt"]
    assert {r["rr_dt"] for r in rows if r["inside"]} == {
        "2024-06-01", "2024-06-30", " 2024-06-15", "2024-06-30 23:59:59", "2024-06-30T23:30:00+05:00",
    }


def test_window_is_thirty_days_ending_at_the_latest_day_of_any_type(spark):
    # Made-up ledger: the latest day comes from a logistics line and an
    # uncounted type; the first window day is 29 days before it.
    lines = [
        ledger_line(0, "a", "2024-06-01"),
        ledger_line(1, "a", "2024-05-31"),
        ledger_line(2, "a", " 2024-06-10 "),
        ledger_line(3, "b", "2024-06-29", op=LOGISTICS, retail=None),
        ledger_line(4, "b", "2024-06-30", op="Штраф"),
        ledger_line(5, "c", None),
    ]
    tables = build_tables(spark, lines)
    w = report_window(tables.operations)
    assert (w.start, w.end) == (dt.date(2024, 6, 1), dt.date(2024, 6, 30))
    got = sorted(r["row_id"] for r in window_rows(tables.operations, w).select("row_id").collect())
    assert got == [0, 2, 3]
    assert window_rows(tables.operations, w).where(F.col("op_day").isNull()).count() == 0
