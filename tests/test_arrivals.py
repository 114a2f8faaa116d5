"""Loads that stop and go on give what one load of everything gives."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from builders import build_tables, ledger_line
from helpers import assert_same_rows
from ledgerlens.sources.tables import OPERATIONS_SCHEMA
from ledgerlens.streaming import arrivals, ledger_streams


def _line(row_id, line, day, loaded, barcode="b1", payout=80.0):
    """A made-up ledger line; copies of one line share its id."""
    cells = list(ledger_line(row_id, barcode, day, payout=payout))
    cells[1], cells[-1] = line, loaded
    return tuple(cells)


# Line 1 comes again in the second and third delivery, line 3 within one.
DELIVERIES = [
    [_line(1, 1, "2024-05-01", dt.datetime(2024, 5, 2, 1)), _line(2, 2, "2024-05-01", dt.datetime(2024, 5, 2, 1), "")],
    [_line(3, 1, "2024-05-01", dt.datetime(2024, 6, 2, 1)), _line(4, 3, "2024-06-01", dt.datetime(2024, 6, 2, 1)),
     _line(5, 3, "2024-06-01", dt.datetime(2024, 6, 2, 2))],
    [_line(6, 1, "2024-05-01", dt.datetime(2024, 7, 2, 1)), _line(7, 4, "2024-05-01", dt.datetime(2024, 7, 2, 1), payout=70.0)],
]


def _deliver(spark, source, numbers):
    for n in numbers:
        spark.createDataFrame(DELIVERIES[n], OPERATIONS_SCHEMA).coalesce(1).write.parquet(f"{source}/arrival={n + 1}")


def _rows(df):
    return df.select(*sorted(df.columns)).collect()


def _product_summary(spark, source, target, checkpoint):
    match = build_tables(spark, [], [(1, "b1", "Q1", "")]).barcode_match
    return ledger_streams.run_product_summary(spark, source, match, target=target, checkpoint=checkpoint)


STREAMS = {
    "landing": ledger_streams.run_ledger_to_table,
    "late lines": lambda s, source, t, c: ledger_streams.run_late_line_alerts(s, source, target=t, checkpoint=c),
    "first arrivals": ledger_streams.run_line_dedup,
    "monitor": ledger_streams.run_load_monitor,
    "daily sums": lambda s, source, t, c: ledger_streams.run_daily_commission(s, source, target=t, checkpoint=c),
    "product summary": _product_summary,
}


@pytest.mark.parametrize("name", STREAMS)
def test_resumed_stream_equals_one_run(spark, name):
    run, root = STREAMS[name], tempfile.mkdtemp(prefix="ledgerlens-arrivals-")
    _deliver(spark, f"{root}/in", [0])
    run(spark, f"{root}/in", f"{root}/out", f"{root}/progress")
    _deliver(spark, f"{root}/in", [1, 2])
    resumed = _rows(run(spark, f"{root}/in", f"{root}/out", f"{root}/progress"))
    assert_same_rows(resumed, _rows(run(spark, f"{root}/in", f"{root}/out2", f"{root}/progress2")), name)
    again = _rows(run(spark, f"{root}/in", f"{root}/out", f"{root}/progress"))
    assert_same_rows(again, resumed, f"{name}, nothing new")
    if name == "first arrivals":
        assert sorted(r["row_id"] for r in resumed) == [1, 2, 4, 7]


@pytest.mark.parametrize("name", ["daily sums", "product summary"])
def test_running_sums_need_no_state_but_their_table(spark, name):
    run, root = STREAMS[name], tempfile.mkdtemp(prefix="ledgerlens-arrivals-")
    whole = {}
    for n in range(len(DELIVERIES)):
        _deliver(spark, f"{root}/in", [n])
        whole[n] = _rows(run(spark, f"{root}/in", f"{root}/out", f"{root}/progress"))
    assert not Path(f"{root}/progress/state").exists()
    # As if the run had died between writing the last batch and noting it as done.
    for note in Path(f"{root}/progress/commits").glob("*2*"):
        note.unlink()
    replayed = _rows(run(spark, f"{root}/in", f"{root}/out", f"{root}/progress"))
    assert_same_rows(replayed, whole[2], "last batch replayed")
    assert Path(f"{root}/progress/commits/2").exists()
    anew = _rows(run(spark, f"{root}/in", f"{root}/out", f"{root}/progress-anew"))
    assert_same_rows(anew, whole[2], "read again from the start")
    if name == "daily sums":
        assert sorted(r["n_rows"] for r in whole[2]) == [1, 2, 4]


def test_monitor_counts_an_export_that_lands_between_its_streams_once(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="ledgerlens-arrivals-")
    _deliver(spark, f"{root}/in", [0])
    drain, waiting = ledger_streams._drain, [1]

    def drain_then_deliver(query):
        drain(query)
        while waiting:
            _deliver(spark, f"{root}/in", [waiting.pop()])

    monkeypatch.setattr(ledger_streams, "_drain", drain_then_deliver)
    first = ledger_streams.run_load_monitor(spark, f"{root}/in", f"{root}/out", f"{root}/progress").collect()
    assert [(r["n_rows"], r["n_redelivered"]) for r in first] == [(2, 0)]
    then = ledger_streams.run_load_monitor(spark, f"{root}/in", f"{root}/out", f"{root}/progress")
    assert [(r["n_rows"], r["n_redelivered"]) for r in then.orderBy("load_hour").collect()] == [(2, 0), (2, 1), (1, 1)]


@pytest.mark.parametrize("load", [arrivals.append_arrivals, arrivals.merge_latest_arrivals])
def test_stopped_load_goes_on_after_its_last_arrival(spark, load):
    root = tempfile.mkdtemp(prefix="ledgerlens-arrivals-")
    _deliver(spark, f"{root}/in", [0, 1, 2])
    load(spark, f"{root}/in", f"{root}/out", stop_after=1)
    got = sorted(r["row_id"] for r in load(spark, f"{root}/in", f"{root}/out").collect())
    assert got == ([1, 2, 3, 4, 5, 6, 7] if load is arrivals.append_arrivals else [2, 5, 6, 7])


def test_arrivals_without_a_line_that_came_again_are_not_rewritten(spark):
    root = tempfile.mkdtemp(prefix="ledgerlens-arrivals-")
    _deliver(spark, f"{root}/in", [0, 1])
    arrivals.merge_latest_arrivals(spark, f"{root}/in", f"{root}/out")
    stored = {f for f in Path(f"{root}/out").glob("bucket=*/*.parquet")}
    _deliver(spark, f"{root}/in", [2])
    # Line 1 comes again; its current row is in the second arrival, line 2 is in the first.
    latest = arrivals.merge_latest_arrivals(spark, f"{root}/in", f"{root}/out")
    kept = stored & set(Path(f"{root}/out").glob("bucket=*/*.parquet"))
    assert kept and {f for f in stored if f.parent.name == "bucket=1"} <= kept
    assert sorted(r["row_id"] for r in latest.collect()) == [2, 5, 6, 7]


def test_first_arrivals_are_read_again_with_one_deal_of_their_lines(spark, capsys):
    root = tempfile.mkdtemp(prefix="ledgerlens-arrivals-")
    _deliver(spark, f"{root}/in", [0, 1, 2])
    firsts = spark.createDataFrame([DELIVERIES[1][1], DELIVERIES[2][1]], OPERATIONS_SCHEMA).select("rrd_id", "loaded_at", "row_id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        whole = ledger_streams._whole_lines(spark, f"{root}/in", firsts)
        whole.explain()
        assert sorted(r["row_id"] for r in whole.collect()) == [4, 7]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # One for the lines, one for the ids.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
