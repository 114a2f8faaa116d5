"""Several accounts in one run, CSV imports, stage counts and date layouts, on exports made up for the test."""

from __future__ import annotations

import csv
import datetime as dt
import random
import tempfile
from pathlib import Path

import pytest

from builders import build_tables, ledger_line
from ledgerlens.functions.parsing import parse_day
from ledgerlens.operators.ledger import ReportWindow, window_rows
from ledgerlens.plans import reports
from ledgerlens.plans.accounts import failed_accounts, publish_account_summaries
from ledgerlens.sources.exports import import_ledger_csv
from ledgerlens.sources.tables import MissingColumnsError


def _folder(kind: str) -> str:
    return tempfile.mkdtemp(prefix=f"ledgerlens-{kind}-")


MATCH = [(1, "b", "q", "")]


def _account(spark, *days: str, payout: float = 80.0):
    return build_tables(spark, [ledger_line(i, "b", d, payout=payout) for i, d in enumerate(days)], MATCH)


def test_one_account_with_a_bad_date_leaves_the_others_alone(spark):
    root = _folder("accounts")
    accounts = {
        "a/1": _account(spark, "2024-03-01"), "bad": _account(spark, "2024-03-05", "soon"),
        "c": _account(spark, "2024-06-01", "2024-01-01"), "none": _account(spark), "undated": _account(spark, ""),
    }
    rows = publish_account_summaries(accounts, root).collect()
    assert sorted((r.account, r.window_end, r.qr, r.commission_sum) for r in rows) == [
        ("a/1", dt.date(2024, 3, 1), "q", 20.0), ("c", dt.date(2024, 6, 1), "q", 20.0),
    ]
    (failed,) = failed_accounts(spark, root).collect()
    assert failed.account == "bad" and "soon" in failed.failure

    before = {f: f.stat().st_mtime_ns for f in Path(root, "summaries").rglob("*.parquet")}
    again = publish_account_summaries({"bad": _account(spark, "2024-03-05", payout=50.0)}, root).collect()
    assert [(r.account, r.commission_sum) for r in again] == [("bad", 50.0)]
    assert failed_accounts(spark, root).collect() == []
    assert all(f.stat().st_mtime_ns == at for f, at in before.items())


CELLS = ["", " outer ", 'say "hi"', "a,b", "line\nbreak", "back\\slash", "'", "Рубашка", '"', "\ttab", "cr\r\nlf"]
HEADER = ["rrd_id", "barcode", "nm_id", "sa_name", "subject_name", "supplier_oper_name", "rr_dt", "retail_amount", "ppvz_for_pay", "ppvz_spp_prc"]


def _write(lines: list[list[str]], cuts: list[int]) -> str:
    folder = _folder("csv")
    for n, (first, last) in enumerate(zip([0, *cuts], [*cuts, len(lines)])):
        with Path(folder, f"part {n:02}.csv").open("w", newline="", encoding="utf-8") as out:
            csv.writer(out, lineterminator="\n").writerows([HEADER, *lines[first:last]])
    return folder


def test_lines_are_numbered_however_the_files_are_cut(spark):
    rng = random.Random(6)
    lines = [[str(rng.randrange(99)), *(rng.choice(CELLS) for _ in range(5)), rng.choice(["02.03.2024", ""]), "1,5", " 2 ", "x"] for _ in range(300)]
    expected = [(n, int(c[0]), *c[1:6], dt.date(2024, 3, 2) if c[6] else None, 1.5, 2.0, None) for n, c in enumerate(lines, 1)]
    for cuts in ([], [1, 1, 290], sorted(rng.sample(range(300), 12))):
        found = import_ledger_csv(spark, _write(lines, cuts), "dd.MM.yyyy").collect()
        assert sorted(tuple(r) for r in found) == expected


@pytest.mark.parametrize("date", ["2024-03-02", "31.02.2024", "2.3.2024", "02.03.2024 10:00", "soon"])
def test_dates_in_another_layout_stop_the_import(spark, date):
    folder = _write([["1", "", "", "", "", "", date, "", "", ""]], [])
    with pytest.raises(Exception, match="malformed date"):
        import_ledger_csv(spark, folder, "dd.MM.yyyy").collect()


def test_import_reads_iso_dates_by_default(spark):
    folder = _write([["1", "", "", "", "", "", "2024-03-02 9:05", "", "", ""]], [])
    assert import_ledger_csv(spark, folder).first().op_day == dt.date(2024, 3, 2)


def test_report_leaves_out_what_the_catalogue_lacks(spark):
    tables = build_tables(spark, [ledger_line(1, "b", "2024-03-01")], MATCH, [(1, "q", "d", "E", "t", "p", "l")])
    whole = reports.product_commission_report(tables).first().asDict()
    assert len(whole) == 101
    for missing in (["se"], ["create_date", "link_photo"], reports.PRODUCT_ATTRIBUTES):
        less = tables.with_frame("products", tables.products.drop(*missing))
        report = reports.product_commission_report(less)
        assert report.columns == [c for c in whole if c not in missing]
        assert report.first().asDict() == {c: x for c, x in whole.items() if c not in missing}
        with pytest.raises(MissingColumnsError, match=missing[0]):
            reports.barcode_commission_report(less)


@pytest.mark.parametrize(
    "text, documented",
    [("2024-03-01", True), ("2024-03-01 09:05:00", True), ("2024-03-01T23:30:00+03:00", True), ("2024-03-01 9:05:00", False),
     ("2024-03-01 10:00", False), ("2024-03-01T10:00:00", False), ("2024-03-01 25:00:00", False), ("2024-03-01+03:00", False)],
)
def test_text_after_a_date(spark, text, documented):
    cell = spark.createDataFrame([(text,)], "t string")
    assert cell.select(parse_day("t")).first()[0] == dt.date(2024, 3, 1)
    if documented:
        assert cell.select(parse_day("t", documented=True)).first()[0] == dt.date(2024, 3, 1)
    else:
        with pytest.raises(Exception, match="malformed date"):
            cell.select(parse_day("t", documented=True)).collect()


@pytest.mark.parametrize("text", ["21.03.2024", "01.03.2024", "March", "2024-03-011", "2024-03-01, late"])
def test_a_given_window_does_not_hide_malformed_dates(spark, text):
    tables = build_tables(spark, [ledger_line(1, "b", text)])
    with pytest.raises(Exception, match="malformed date"):
        window_rows(tables.operations, ReportWindow(dt.date(2024, 3, 10))).collect()
