"""Bookkeeping over the whole ledger: months that close, and charges shared out to products."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.commission import CHARGES, DEFAULT_TYPES, OperationTypes
from ledgerlens.functions.parsing import parse_cents, utc_day
from ledgerlens.operators.history import with_total_before
from ledgerlens.operators.ledger import typed_ledger
from ledgerlens.operators.lookups import match_rows
from ledgerlens.operators.upserts import read_table_or_none
from ledgerlens.session import checkpoint_root, scratch_path, tables_root
from ledgerlens.sources.sinks import write_table
from ledgerlens.sources.tables import LedgerTables

log = logging.getLogger(__name__)


def _month(day: Column | str) -> Column:
    return F.trunc(day, "month")


def booked_months(spark: SparkSession, path: str) -> DataFrame | None:
    """The published totals of all months, or None before the first run."""
    closed, still_open = (read_table_or_none(spark, f"{path}/{part}") for part in ("closed", "open"))
    if closed is None or still_open is None:
        return closed
    # A run that was cut short may have closed months that still stand among the open ones.
    last = closed.agg(F.max("booked_month").alias("last"))
    newer = still_open.crossJoin(F.broadcast(last)).where("last IS NULL OR booked_month > last").drop("last")
    return closed.unionByName(newer)


def ledger_month_close(tables: LedgerTables, path: str | None = None, close_day: int = 10) -> DataFrame:
    """Book each ledger line into an accounting month and publish the months' totals at ``path``.

    A month closes at the start of day ``close_day`` (1 to 28, UTC) of the month
    after it. A line belongs to the month of its day, or, if it was loaded after
    that month's close, to the first month that was open then. Rows are totals
    per booked month, month of the day, and operation type.

    Once a line has been loaded after a month's close, nothing can be added to
    that month any more. Its totals are then stored for good: later runs leave
    them as they are, even if old lines have been changed since. The other
    months are replaced by every run.
    """
    if not 1 <= close_day <= 28:
        raise ValueError(f"close_day must be from 1 to 28, not {close_day}")
    spark, target = tables.spark, path or f"{tables_root(tables.spark)}/{tables.label}/month_close"
    checkpoint_root(spark)
    first_open = _month(F.date_sub(utc_day("loaded_at"), close_day - 1))
    lines = typed_ledger(tables.operations).where("op_day IS NOT NULL").withColumn("op_month", _month("op_day"))
    # At most one row for each pair of months and type.
    totals = lines.groupBy(F.greatest("op_month", first_open).alias("booked_month"), "op_month", "supplier_oper_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"{c}_sum") for c in ("retail", "payout")],
    ).coalesce(1).checkpoint()
    open_from = tables.operations.agg(F.max(first_open)).first()[0]
    closed = read_table_or_none(spark, f"{target}/closed")
    last_closed = None if closed is None else closed.agg(F.max("booked_month")).first()[0]
    if last_closed:
        totals = totals.where(F.col("booked_month") > F.lit(last_closed))
    is_closed = F.coalesce(F.col("booked_month") < F.lit(open_from), F.lit(False))
    # One file: a run that is cut short adds all of the closed months or none.
    totals.where(is_closed).write.mode("append").parquet(f"{target}/closed")
    write_table(totals.where(~is_closed), f"{target}/open")
    return booked_months(spark, target)


def shared_charges_by_product(
    tables: LedgerTables, charges: tuple[str, ...] = CHARGES, types: OperationTypes = DEFAULT_TYPES, path: str | None = None
) -> DataFrame:
    """Share each month's charges that name no barcode among the products sold in it, by their sales.

    One row per month and ``qr`` with positive sales. Shares are rounded down
    to 0.01, and what is missing then goes in steps of 0.01 to the products that
    lost most by rounding, so that a month's shares add up to its charges.
    Amounts are exact decimals throughout. A barcode mapped twice counts twice.

    Months whose charges found no product are logged, and listed with their
    charges in a table at ``path``, which is replaced by every run.
    """
    checkpoint_root(tables.spark)
    target = path or f"{tables_root(tables.spark)}/{tables.label}/unshared_charges"
    op = F.col("supplier_oper_name")
    is_charge = op.isin(*charges) & (F.col("barcode") == "")
    lines = typed_ledger(tables.operations, keep=("retail_amount", "ppvz_for_pay")).where(
        F.col("op_day").isNotNull() & ((op == types.sale) | is_charge)
    )
    by_barcode = lines.groupBy(_month("op_day").alias("month"), "barcode").agg(
        F.sum(F.when(op == types.sale, parse_cents("retail_amount"))).alias("sales"),
        F.sum(F.when(is_charge, parse_cents("ppvz_for_pay"))).alias("charge"),
    ).checkpoint()
    sales = by_barcode.join(match_rows(tables.barcode_match).select("barcode", "qr"), "barcode").groupBy("month", "qr").agg(
        F.sum("sales").alias("sales")
    ).where("sales > 0")
    months = by_barcode.groupBy("month").agg(F.coalesce(F.sum("charge"), F.lit(0)).alias("charge")).join(
        sales.groupBy("month").agg(F.sum("sales").alias("month_sales")), "month", "left"
    ).checkpoint()
    write_table(months.where("charge <> 0 AND month_sales IS NULL").select("month", _money("charge").alias("charges")), target)
    for row in tables.spark.read.parquet(target).orderBy("month").collect():
        log.warning("no product was sold in %s to bear its charges of %s", row["month"].strftime("%Y-%m"), row["charges"])

    exact = sales.join(F.broadcast(months), "month").withColumn(
        "product", F.col("charge").cast("decimal(19,0)") * F.col("sales").cast("decimal(19,0)")
    ).withColumn("cut_off", F.expr("pmod(product, CAST(month_sales AS DECIMAL(19,0)))"))
    shares = exact.select(
        "month", "qr", "sales", "charge", "cut_off", F.lit(1).alias("one"),
        F.expr("(product - cut_off) div CAST(month_sales AS DECIMAL(19,0))").alias("share"),
    )
    # Ranked over all months at once, so that no task has to hold a month's products.
    stored = scratch_path(tables.spark, "charge-shares")
    with_total_before(shares, [F.asc("month"), F.desc("cut_off"), F.asc("qr")], "one", "place").write.parquet(stored)
    ranked = tables.spark.read.parquet(stored)
    missing = ranked.groupBy("month").agg(F.min("place").alias("first"), (F.max("charge") - F.sum("share")).alias("missing"))
    rounded_up = (F.col("place") - F.col("first") < F.col("missing")).cast("long")
    return ranked.join(F.broadcast(missing), "month").select(
        "month", "qr", _money("sales").alias("sales"), _money(F.col("share") + rounded_up).alias("shared_charge")
    )


def _money(cents: Column | str) -> Column:
    cents = F.col(cents) if isinstance(cents, str) else cents
    return (cents.cast("decimal(18,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(18,2)")
