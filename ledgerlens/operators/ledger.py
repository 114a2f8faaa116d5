"""Typed ledger rows, the report window and the rows the reports count.

The report window is anchored on the data: it ends at the latest operation day
of the whole ledger (any type, any barcode) and spans ``days`` calendar days.
That day is the one value a job fetches to the driver; it becomes a literal,
so the window filter is constant-folded and, through a text pre-filter on
``rr_dt``, reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.commission import (
    DEFAULT_TYPES,
    OperationTypes,
    commission_rate,
    signed_contribution,
)
from ledgerlens.functions.parsing import parse_amount, parse_day, try_parse_day
from ledgerlens.functions.text import blank_if_null

LEDGER_TEXT = ["barcode", "nm_id", "sa_name", "subject_name", "supplier_oper_name"]


def typed_ledger(ops: DataFrame, strict: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per ledger row: text with NULL as ``''``, amounts, day.

    ``strict`` makes a malformed date stop the job; otherwise it becomes NULL.
    ``keep`` passes raw columns through unchanged.
    """
    day = parse_day("rr_dt") if strict else try_parse_day("rr_dt")
    return ops.select(
        "row_id",
        "rrd_id",
        "realizationreport_id",
        *[blank_if_null(c).alias(c) for c in LEDGER_TEXT],
        day.alias("op_day"),
        parse_amount("retail_amount").alias("retail"),
        parse_amount("ppvz_for_pay").alias("payout"),
        parse_amount("ppvz_spp_prc").alias("spp_prc"),
        "loaded_at",
        *keep,
    )


class EmptyLedgerError(ValueError):
    """No ledger row has an operation day, so no report window exists."""


@dataclass(frozen=True)
class ReportWindow:
    """``days`` consecutive calendar days ending at ``end`` (inclusive)."""

    end: dt.date
    days: int = 30

    @property
    def start(self) -> dt.date:
        return self.end - dt.timedelta(days=self.days - 1)

    @property
    def dates(self) -> list[dt.date]:
        return [self.start + dt.timedelta(days=i) for i in range(self.days)]

    @property
    def labels(self) -> list[str]:
        return [d.isoformat() for d in self.dates]

    def shifted(self, days_back: int) -> "ReportWindow":
        return ReportWindow(self.end - dt.timedelta(days=days_back), self.days)

    def contains(self, day: Column | str) -> Column:
        d = F.col(day) if isinstance(day, str) else day
        return d.between(F.lit(self.start), F.lit(self.end))

    def text_prefilter(self, rr_dt: str = "rr_dt") -> Column:
        """A filter on the raw date text, implied by :meth:`contains`, that Parquet can use.

        It leaves out texts that sort like dates of this century outside the
        window. Other texts are kept for parsing, so that a date in another
        layout, such as ``21.03.2024``, is still reported.
        """
        c = F.col(rr_dt)
        after = (self.end + dt.timedelta(days=1)).isoformat()
        inside = (c >= F.lit(self.start.isoformat())) & (c < F.lit(after))
        return inside | (c < F.lit("2000-")) | (c > F.lit("2099-12-32"))


def latest_day(ops: DataFrame) -> dt.date:
    """The latest operation day over every ledger row; fails if there is none.

    Every row's date is parsed strictly here, so a malformed date anywhere in
    the ledger stops the job before any report is built.
    """
    row = ops.select(F.max(parse_day("rr_dt")).alias("d")).first()
    if row is None or row["d"] is None:
        raise EmptyLedgerError("no ledger row has an operation date; the report window is undefined")
    return row["d"]


def report_window(ops: DataFrame, days: int = 30, end: dt.date | None = None) -> ReportWindow:
    return ReportWindow(end if end is not None else latest_day(ops), days)


def with_row_metrics(rows: DataFrame, types: OperationTypes = DEFAULT_TYPES) -> DataFrame:
    """Add ``rk`` (real commission, percent) and ``contribution`` (signed money)."""
    return rows.withColumns({
        "rk": commission_rate("retail", "payout"),
        "contribution": signed_contribution("supplier_oper_name", "retail", "payout", types),
    })


def window_rows(
    ops: DataFrame,
    window: ReportWindow,
    types: OperationTypes = DEFAULT_TYPES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed rows inside the window whose operation type the reports count."""
    typed = typed_ledger(ops.where(window.text_prefilter()), keep=keep)
    return typed.where(window.contains("op_day") & types.is_counted("supplier_oper_name"))


def counted_rows(ops: DataFrame, types: OperationTypes = DEFAULT_TYPES) -> DataFrame:
    """Typed rows with a day and a counted operation type, over the whole ledger."""
    typed = typed_ledger(ops)
    return typed.where(F.col("op_day").isNotNull() & types.is_counted("supplier_oper_name"))


def window_facts(
    ops: DataFrame,
    window: ReportWindow,
    types: OperationTypes = DEFAULT_TYPES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Window rows with their row metrics: the facts every report aggregates."""
    return with_row_metrics(window_rows(ops, window, types, keep), types)


def calendar(spark_df: DataFrame, window: ReportWindow) -> DataFrame:
    """The window's days as a one-column ``day`` DataFrame, oldest first."""
    return spark_df.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(window.start), F.lit(window.end))).alias("day")
    )
