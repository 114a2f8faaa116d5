"""The assembled reports equal their separately checked building blocks, cell by cell."""

from __future__ import annotations

import datetime as dt

import pytest

from tables_under_test import data_root, duck
from helpers import assert_same_rows
from ledgerlens import jobs
from ledgerlens.plans.oracle import reference_sql

SUMMARY = ["commission_sum", "avg_rk", "avg_spp", "avg_total"]
MEASURES = ["RK", "SPP", "TOTAL"]


def _folder(name: str) -> str:
    path = data_root() / name
    if not path.exists():
        pytest.skip(f"no {name} tables")
    return str(path)


def _split(report_rows, key: str, attributes: list[str]):
    """Report rows → (attribute rows, summary rows, long day rows)."""
    attrs, summary, days = [], [], []
    for r in report_rows:
        d = r.asDict()
        attrs.append(tuple(d[c] for c in attributes))
        summary.append((d[key], *[d[c] for c in SUMMARY]))
        labels = sorted({c.rsplit("_", 1)[0] for c in d if c.endswith("_RK")})
        for label in labels:
            days.append((d[key], dt.date.fromisoformat(label), *[d[f"{label}_{m}"] for m in MEASURES]))
    return attrs, summary, days


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_product_report_is_its_blocks(spark, folder):
    path = _folder(folder)
    if duck(path).execute(reference_sql("products_missing_for_report")).fetchall():
        pytest.skip("catalogue lacks a report product; the report stops by design")
    report = jobs.product_commission_report(spark, path)
    assert len(report.columns) == 101
    rows = report.collect()
    keys = [r["qr"] for r in rows]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8")) and len(set(keys)) == len(keys)
    block = jobs.product_attribute_block(spark, path)
    attrs, summary, days = _split(rows, "qr", block.columns)
    assert_same_rows(attrs, block.collect(), "attributes")
    assert_same_rows(summary, jobs.product_commission_summary(spark, path).collect(), "summary")
    assert_same_rows(days, jobs.product_daily_rates(spark, path).collect(), "day matrix")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_barcode_report_is_its_blocks(spark, folder):
    path = _folder(folder)
    report = jobs.barcode_commission_report(spark, path)
    assert len(report.columns) == 110
    rows = report.collect()
    keys = [r["barcode"] for r in rows]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8")) and len(set(keys)) == len(keys)
    block = jobs.barcode_attribute_block(spark, path)
    attrs, summary, days = _split(rows, "barcode", block.columns)
    assert_same_rows(attrs, block.collect(), "attributes")
    assert_same_rows(summary, jobs.barcode_commission_summary(spark, path).collect(), "summary")
    assert_same_rows(days, jobs.barcode_daily_rates(spark, path).collect(), "day matrix")
