"""Column expressions against plain-Python statements of the same rules, on odd cells."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from builders import LOGISTICS, RETURN, SALE
from ledgerlens.functions.commission import commission_rate, signed_contribution
from ledgerlens.functions.parsing import parse_amount, parse_day, try_parse_day
from ledgerlens.functions.photos import first_photo_url, photo_form
from ledgerlens.functions.text import blank_if_null, is_blank


def _one_column(spark, values, name="v"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {name} string")


AMOUNTS = {
    "12,5": 12.5,
    " 7,25 ": 7.25,
    "-3,1": -3.1,
    "+4": 4.0,
    ",5": 0.5,
    "5,": 5.0,
    "1,234": 1.234,
    "1e3": 1000.0,
    "2,5E-1": 0.25,
    "0": 0.0,
    "": None,
    "   ": None,
    None: None,
    "abc": None,
    "1 234,56": None,
    "12%": None,
    "nan": None,
    "inf": None,
    "1e999": None,
    "0x10": None,
    "1,2,3": None,
    "--1": None,
}


def test_parse_amount_reads_comma_decimals_and_rejects_junk(spark):
    values = list(AMOUNTS)
    rows = _one_column(spark, values).select("i", parse_amount("v").alias("x")).collect()
    got = {values[r["i"]]: r["x"] for r in rows}
    for text, want in AMOUNTS.items():
        if want is None:
            assert got[text] is None, text
        else:
            assert math.isclose(got[text], want), text


DAYS = {
    "2024-06-30": dt.date(2024, 6, 30),
    " 2024-06-30 ": dt.date(2024, 6, 30),
    "2024-06-30 23:59:59": dt.date(2024, 6, 30),
    "2024-06-30T23:30:00+05:00": dt.date(2024, 6, 30),
    "2024-06-30T01:00:00Z": dt.date(2024, 6, 30),
    "2024-02-29": dt.date(2024, 2, 29),
    "": None,
    None: None,
}
BAD_DAYS = ["2023-02-29", "30.06.2024", "2024/06/30", "yesterday", "2024-13-01"]


def test_parse_day_keeps_the_written_day(spark):
    values = list(DAYS)
    rows = _one_column(spark, values).select("i", parse_day("v").alias("d")).collect()
    assert {values[r["i"]]: r["d"] for r in rows} == DAYS


@pytest.mark.parametrize("bad", BAD_DAYS)
def test_parse_day_stops_on_a_malformed_date(spark, bad):
    df = _one_column(spark, ["2024-06-30", bad]).select(parse_day("v"))
    with pytest.raises(Exception, match="malformed date"):
        df.collect()


def test_try_parse_day_gives_null_for_malformed_dates(spark):
    values = list(DAYS) + BAD_DAYS
    rows = _one_column(spark, values).select("i", try_parse_day("v").alias("d")).collect()
    got = {values[r["i"]]: r["d"] for r in rows}
    assert all(got[b] is None for b in BAD_DAYS)
    assert all(got[k] == v for k, v in DAYS.items())


def _rate(retail, payout):
    if retail is None or retail <= 0:
        return 0.0
    return None if payout is None else (1 - payout / retail) * 100


def _contribution(op, retail, payout):
    if op == SALE:
        return None if retail is None or payout is None else retail - payout
    if op == RETURN:
        return None if retail is None or payout is None else payout - retail
    if op == LOGISTICS:
        return None if payout is None else -payout
    return 0.0


def test_rate_and_contribution_follow_the_line_rules(spark):
    cases = [
        (op, r, p)
        for op in [SALE, RETURN, LOGISTICS, "Штраф", None]
        for r in [200.0, 0.0, -5.0, None]
        for p in [150.0, 0.0, None]
    ]
    df = spark.createDataFrame(
        [(i, *c) for i, c in enumerate(cases)], "i int, op string, r double, p double"
    )
    rows = df.select(
        "i", commission_rate("r", "p").alias("rk"), signed_contribution("op", "r", "p").alias("c")
    ).collect()
    for row in rows:
        op, r, p = cases[row["i"]]
        for got, want in [(row["rk"], _rate(r, p)), (row["c"], _contribution(op, r, p))]:
            assert (got is None and want is None) or math.isclose(got, want, abs_tol=1e-9), (op, r, p)


PHOTOS = {
    '[{"big": "https://img/1.jpg", "url": "u"}]': ("https://img/1.jpg", "big"),
    ' [ {"url": "https://img/2.jpg"} , {"big": "x"} ] ': ("https://img/2.jpg", "url"),
    '[{"big": null, "url": "u"}]': ("", "blank_big"),
    '[{"big": "", "url": "u"}]': ("", "blank_big"),
    '[{"c246x328": "s"}]': ("", "no_link"),
    "[]": ("", "no_link"),
    '["https://img/3.jpg"]': ("", "no_link"),
    '{"big": "https://img/4.jpg"}': ("", "invalid"),
    '[{"big": "a"}] trailing': ("", "invalid"),
    "[{'big': 'a'}]": ("", "invalid"),
    "": ("", "missing"),
    None: ("", "missing"),
}


def test_first_photo_url_reads_element_zero_only(spark):
    values = list(PHOTOS)
    rows = _one_column(spark, values).select(
        "i", first_photo_url("v").alias("url"), photo_form("v").alias("form")
    ).collect()
    assert {values[r["i"]]: (r["url"], r["form"]) for r in rows} == PHOTOS


def test_blank_text_keeps_spaces_and_merges_null_with_empty(spark):
    values = [None, "", " ", "007", "7"]
    rows = _one_column(spark, values).select(
        "i", blank_if_null("v").alias("t"), is_blank("v").alias("b")
    ).collect()
    got = {r["i"]: (r["t"], r["b"]) for r in rows}
    assert got == {0: ("", True), 1: ("", True), 2: (" ", False), 3: ("007", False), 4: ("7", False)}

