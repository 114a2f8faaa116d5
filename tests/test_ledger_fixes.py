"""Lookup keys, photo texts, long chains and old ledgers: cases that are easily lost."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import AnalysisException

from builders import build_tables, ledger_line
from ledgerlens.functions.parsing import parse_amount, try_parse_day
from ledgerlens.functions.photos import first_photo_url, photo_form
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.upserts import read_table_or_none
from ledgerlens.plans import models
from ledgerlens.plans.families import connected_families


@pytest.mark.parametrize(
    "photos, link, form",
    [
        ('[{"big":"a"}]', "a", "big"),
        (' [{"big":"a"}]\n', "a", "big"),
        ('[{"big":"a"}]]', "", "invalid"),
        ('[{"big":"a"}] []', "", "invalid"),
        ('[{"big":"a"}],[1]', "", "invalid"),
        ('[{"big":"a"}],"x":[1]', "", "invalid"),
        ('[{"big":"a"}]} []', "", "invalid"),
        ('[{"big":"a","big":"b"}]', "", "invalid"),
        ('[{"url":"u"}]', "u", "url"),
        ("[]", "", "no_link"),
    ],
)
def test_photo_text_must_be_one_json_array(spark, photos, link, form):
    row = spark.createDataFrame([(photos,)], "p string").select(first_photo_url("p"), photo_form("p")).first()
    assert tuple(row) == (link, form)


def test_a_line_break_after_a_cell_makes_it_junk(spark):
    row = spark.createDataFrame([("12,5\n", "2024-03-02\n")], "a string, d string").select(parse_amount("a"), try_parse_day("d"))
    assert tuple(row.first()) == (None, None)


@pytest.mark.parametrize("order", [lambda i: i, lambda i: i * 7919 % 301])
def test_a_chain_of_300_links_is_one_component(spark, order):
    links = spark.createDataFrame([(order(i), order(i + 1)) for i in range(300)] + [(1000, 1001), (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}


def test_a_chain_of_barcodes_is_one_family(spark):
    edges = spark.createDataFrame([(f"z{i:03}", f"qr:{g}") for i in range(150) for g in (i, i + 1)], "barcode string, grp string")
    nodes = spark.createDataFrame([(f"z{i:03}",) for i in range(150)] + [("alone",)], "barcode string")
    labels = {r.barcode: r.label for r in connected_families(nodes, edges).collect()}
    assert labels.pop("alone") == "alone" and set(labels.values()) == {"z000"} and len(labels) == 150


def test_products_without_recent_sales_get_a_forecast(spark):
    lines = [ledger_line(0, "old", "2024-01-05", retail=100.0, payout=80.0), ledger_line(1, "new", "2024-06-30", retail=100.0, payout=90.0)]
    rows = models.commission_rate_forecast(build_tables(spark, lines, [(0, "old", "O", ""), (1, "new", "N", "")])).collect()
    assert sorted(r.qr for r in rows) == ["N"] * 7 + ["O"] * 7
    assert all(math.isclose(r.rk_forecast, 20.0 if r.qr == "O" else 10.0) for r in rows)


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert read_table_or_none(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()  # a table whose files are lost
    with pytest.raises(AnalysisException):
        read_table_or_none(spark, str(tmp_path / "broken"))
