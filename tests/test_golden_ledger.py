"""Both reports on a small made-up ledger whose every value was worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import LOADED, build_tables
from helpers import assert_same_rows
from ledgerlens.operators.ledger import report_window
from ledgerlens.plans import reports
from ledgerlens.plans.reports import IMAGE_FORMULA
from ledgerlens.sources.tables import MissingColumnsError

LEDGER = """
1;b1;101;too-old;Old;Продажа;2024-03-01;100;50;5
2;b1;101;mug-a;Mugs;Логистика;2024-03-10;0;40;99
3;b1;101;mug-a2;Mugs;Продажа;2024-03-02;1000,00;800,00;10
4;b1;101;mug-a2;Mugs;Продажа;2024-03-02;200;100;20,5
5;b1;101;mug-a2;Mugs;Возврат;2024-03-10;400;300;30
6;b2;101;mug-b;Cups;Продажа;2024-03-10;0;10;0
7;b3;103;cap;Hats;Логистика;2024-03-15;;25;
8;b4;104;bag;Bags;Продажа;2024-03-20;500;375;
9;b5;998;pen;Pens;Продажа;2024-03-21;100;n/a;8
10;b6;999;ink;Inks;Продажа;2024-03-22;80;60;4
11;b1;101;mug-a2;Mugs;Штраф;2024-03-31;0;500;0
12;b1;101;mug-a2;Mugs;Продажа;;100;10;1
"""
MATCH = [(1, "b1", "q1", "300"), (2, "b2", "q1", "310"), (3, "b3", "q10", "50"), (4, "b4", "q2", "120")]
PRODUCTS = [
    (1, "q2", "2023-02-01", "E", "bags", "Bag", "https://example.com/q2.jpg"),
    (2, "q1", "2023-01-01", "E", "kitchen", "Mug", "https://example.com/q1.jpg"),
    (3, "q10", "2023-03-01", "S", "clothes", "Cap", ""),
    (4, "q9", "2023-04-01", "E", "toys", "Ball", ""),
]
CARDS = [
    (1, "101", "2023-01-05", "2024-01-05", "mug", '[{"big":"https://example.com/101.jpg"}]'),
    (2, "103", "2023-03-05", "2024-02-05", "cap", '[{"url":"https://example.com/103.jpg"}]'),
    (3, "104", "2023-02-05", "2024-03-05", "bag", "not json"),
]
SUMMARY = {
    "q1": (150, 23.75, 15.125, 38.875), "q10": (-25, 0, 0, 0), "q2": (125, 25, 0, 0),
    "b1": (160, 95 / 3, 60.5 / 3, 155.5 / 3), "b2": (-10, 0, 0, 0), "b3": (-25, 0, 0, 0),
    "b4": (125, 25, 0, 0), "b5": (0, 0, 8, 0), "b6": (20, 25, 4, 29),
}
#: Rate, discount and total by key and day of March; all other days are 0.
DAYS = {
    ("q1", 2): (35, 15.25, 50.25), ("q1", 10): (12.5, 15, 27.5), ("q2", 20): (25, 0, 0),
    ("b1", 2): (35, 15.25, 50.25), ("b1", 10): (25, 30, 55), ("b4", 20): (25, 0, 0),
    ("b5", 21): (0, 8, 0), ("b6", 22): (25, 4, 29),
}
LISTING = {
    "b1": ("2023-01-05", "2024-01-05", "b1", "101", "Mugs", "mug-a", "https://example.com/101.jpg"),
    "b2": ("2023-01-05", "2024-01-05", "b2", "101", "Mugs", "mug-b", "https://example.com/101.jpg"),
    "b3": ("2023-03-05", "2024-02-05", "b3", "103", "Hats", "cap", "https://example.com/103.jpg"),
    "b4": ("2023-02-05", "2024-03-05", "b4", "104", "Bags", "bag", ""),
    "b5": ("", "", "b5", "", "Pens", "pen", ""),
    "b6": ("", "", "b6", "", "Pens", "ink", ""),
}


def _line(text: str) -> tuple:
    row_id, barcode, nm_id, article, subject, op, day, retail, payout, spp = text.split(";")
    return int(row_id), int(row_id), 1, barcode, nm_id, article, subject, op, day, retail, payout, spp, LOADED


LINES = [_line(text) for text in LEDGER.split("\n") if text]


def _tables(spark, lines=LINES, match=MATCH, products=PRODUCTS, cards=CARDS):
    return build_tables(spark, lines, match, products, cards)


def _measures(key: str) -> list[float]:
    days = [v for day in range(2, 32) for v in DAYS.get((key, day), (0, 0, 0))]
    return [float(v) for v in (*SUMMARY[key], *days)]


def _sums(summary) -> dict[str, float]:
    return {r[0]: round(r["commission_sum"], 6) for r in summary.collect()}


def test_product_report_has_every_value_in_its_place(spark):
    attributes = {p[1]: p[1:] for p in PRODUCTS}
    report = reports.product_commission_report(_tables(spark))
    rows = [tuple(r) for r in report.collect()]
    assert [r[0] for r in rows] == ["q1", "q10", "q2"]
    assert_same_rows(rows, [(*attributes[q], IMAGE_FORMULA, *_measures(q)) for q in ("q1", "q10", "q2")], "product report")
    assert report.columns[11:14] == ["2024-03-02_RK", "2024-03-02_SPP", "2024-03-02_TOTAL"]
    assert report.columns[-1] == "2024-03-31_TOTAL"


def test_barcode_report_has_every_value_in_its_place(spark):
    product = {p[1]: p[1:] for p in PRODUCTS}
    qr = {m[1]: m[2] for m in MATCH}
    rows = [tuple(r) for r in reports.barcode_commission_report(_tables(spark)).collect()]
    assert [r[10] for r in rows] == sorted(LISTING)
    want = [
        (*product.get(qr.get(b), ("",) * 6), IMAGE_FORMULA, "", *LISTING[b], IMAGE_FORMULA, *_measures(b)) for b in LISTING
    ]
    assert_same_rows(rows, want, "barcode report")


def test_blank_barcode_is_a_key_like_any_other(spark):
    lines = [*LINES, _line("13;;104;bag;Bags;Продажа;2024-03-20;100;90;")]
    tables = _tables(spark, lines, [*MATCH, (5, "", "q2", "")])
    assert _sums(reports.product_commission_summary(tables))["q2"] == 135
    assert _sums(reports.barcode_commission_summary(tables))[""] == 10


def test_window_ends_at_the_latest_day_of_any_line(spark):
    tables = _tables(spark, [line for line in LINES if line[0] != 11])
    assert report_window(tables.operations).end == dt.date(2024, 3, 22)
    assert _sums(reports.product_commission_summary(tables))["q1"] == 200


def test_repeated_lookup_keys_multiply_lines(spark):
    twice_mapped = _tables(spark, match=[*MATCH, (5, "b4", "q2", "120")])
    assert _sums(reports.product_commission_summary(twice_mapped))["q2"] == 250
    assert _sums(reports.barcode_commission_summary(twice_mapped))["b4"] == 250
    twice_listed = _tables(spark, cards=[*CARDS, (4, *CARDS[2][1:])])
    assert _sums(reports.product_commission_summary(twice_listed))["q2"] == 125
    assert _sums(reports.barcode_commission_summary(twice_listed))["b4"] == 250
    twice_in_catalogue = _tables(spark, products=[*PRODUCTS, (5, *PRODUCTS[1][1:])])
    assert _sums(reports.barcode_commission_summary(twice_in_catalogue))["b1"] == 320
    with pytest.raises(Exception, match="qr 'q1' has 2 catalogue rows"):
        reports.product_commission_report(twice_in_catalogue).collect()


def test_product_missing_from_the_catalogue_stops_only_the_product_report(spark):
    tables = _tables(spark, products=PRODUCTS[1:])
    with pytest.raises(Exception, match="qr 'q2' has 0 catalogue rows"):
        reports.product_commission_report(tables).collect()
    b4 = reports.barcode_attribute_block(tables).where("barcode = 'b4'").first()
    assert (b4["qr"], b4["product"], b4["create_date"]) == ("q2", "", "")


def test_catalogue_without_a_column_gives_a_narrower_product_report(spark):
    tables = _tables(spark)
    tables = tables.with_frame("products", tables.products.drop("se"))
    report = reports.product_commission_report(tables)
    assert len(report.columns) == 100 and "se" not in report.columns
    assert report.first()["product"] == "Mug"
    with pytest.raises(MissingColumnsError, match="se"):
        reports.barcode_commission_report(tables)


def test_ledger_without_dates_has_no_window(spark):
    with pytest.raises(ValueError):
        report_window(_tables(spark, [(*line[:8], "", *line[9:]) for line in LINES]).operations)
