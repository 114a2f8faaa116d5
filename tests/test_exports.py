"""Reading exports as sellers deliver them, and publishing what comes of them."""

from __future__ import annotations

import csv
import datetime as dt
import tempfile
from pathlib import Path

import pytest

from builders import build_tables, ledger_line
from ledgerlens.operators.ledger import report_window
from ledgerlens.sources.tables import BARCODE_MATCH_SCHEMA, SCHEMAS, LedgerTables, MissingColumnsError, read_declared


def _folder() -> Path:
    return Path(tempfile.mkdtemp(prefix="ledgerlens-exports-"))


def test_csv_files_follow_each_other_by_name(spark):
    # The later file is larger, so Spark gives it to the first task.
    folder, want = _folder(), []
    for name, rows in [("часть 1.csv", 3), ("часть 2.csv", 500)]:
        with (folder / name).open("w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out)
            writer.writerow(["barcode", "qr", "costPrice"])
            for i in range(rows):
                want.append(f"{name}\n{i}")
                writer.writerow([want[-1], "q", "1,5"])
    got = read_declared(spark, str(folder), BARCODE_MATCH_SCHEMA, "csv").orderBy("row_id").collect()
    assert [r["barcode"] for r in got] == want
    assert len({r["row_id"] for r in got}) == len(want)


def test_missing_column_stops_the_read_unless_it_is_optional(spark):
    folder = _folder()
    tables = build_tables(spark, [], products=[(1, "q1", "", "E", "", "Mug", "")])
    tables.products.drop("se").write.parquet(f"{folder}/products.parquet")
    tables.barcode_match.drop("qr").write.parquet(f"{folder}/barcode_match.parquet")
    opened = LedgerTables.open(spark, str(folder))
    assert opened.products.columns == [c for c in SCHEMAS["products"].names if c != "se"]
    with pytest.raises(MissingColumnsError, match="qr"):
        opened.barcode_match


def test_other_date_layout_is_read_where_it_is_named(spark):
    folder = _folder()
    lines = [ledger_line(1, "b1", "02.03.2024"), ledger_line(2, "b1", "01.03.2024"), ledger_line(3, "b1", "")]
    build_tables(spark, lines).operations.write.parquet(f"{folder}/operations.parquet")
    window = report_window(LedgerTables.open(spark, str(folder), date_format="dd.MM.yyyy").operations)
    assert window.end == dt.date(2024, 3, 2)
    with pytest.raises(Exception, match="malformed date"):
        report_window(LedgerTables.open(spark, str(folder)).operations)
