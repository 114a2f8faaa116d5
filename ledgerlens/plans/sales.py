"""What sells: products by their share of revenue, pauses in sales, and margins at dated unit costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.commission import DEFAULT_TYPES, OperationTypes
from ledgerlens.operators.history import with_total_before, with_value_in_force
from ledgerlens.operators.ledger import ReportWindow, counted_rows, latest_day, report_window, typed_ledger, window_rows
from ledgerlens.operators.lookups import match_rows
from ledgerlens.sources.tables import LedgerTables


def monthly_margin_with_dated_costs(tables: LedgerTables, costs: DataFrame, types: OperationTypes = DEFAULT_TYPES) -> DataFrame:
    """Monthly margin per product, each sale and return at the unit cost in force on its day.

    ``costs`` lists unit costs: barcode, start (date) and cost, any number for
    each barcode, in any order; a cost holds until the next start. Over the
    whole ledger, one row per ``qr`` and month with sales, returns or logistics:
    what was paid out for sales less returns, logistics charges, costs of the
    goods sold less those returned, and the margin. Sales and returns before a
    barcode's first cost count in n_missing_cost only. A barcode mapped twice
    counts twice.
    """
    op, payout = F.col("supplier_oper_name"), F.col("payout")
    daily = counted_rows(tables.operations, types).groupBy("barcode", "op_day").agg(
        F.count(F.when(op == types.sale, 1)).alias("n_sales"),
        F.count(F.when(op == types.return_, 1)).alias("n_returns"),
        F.sum(F.when(op == types.sale, payout).when(op == types.return_, -payout)).alias("payout_net"),
        F.sum(F.when(op == types.logistics, payout)).alias("logistics"),
    )
    at_cost = with_value_in_force(daily, costs, "barcode", "op_day", "start", "cost")
    monthly = at_cost.groupBy("barcode", F.trunc("op_day", "month").alias("month")).agg(
        F.sum("payout_net").alias("payout_net"),
        F.sum("logistics").alias("logistics"),
        F.sum((F.col("n_sales") - F.col("n_returns")) * F.col("cost")).alias("cost_total"),
        F.sum(F.when(F.col("cost").isNull(), F.col("n_sales") + F.col("n_returns")).otherwise(0)).alias("n_missing_cost"),
    )
    money = ["payout_net", "logistics", "cost_total"]
    by_product = monthly.join(match_rows(tables.barcode_match).select("barcode", "qr"), "barcode").groupBy("qr", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in money], F.sum("n_missing_cost").alias("n_missing_cost")
    )
    margin = F.col("payout_net") - F.col("logistics") - F.col("cost_total")
    return by_product.select("qr", "month", *money, margin.alias("margin"), "n_missing_cost")


def sales_gap_periods(
    tables: LedgerTables, least_gap: int = 7, days: int = 30, least_sale_days: int = 10, types: OperationTypes = DEFAULT_TYPES
) -> DataFrame:
    """Pauses of ``least_gap`` days or more in the sales of barcodes that sold regularly before.

    Regularly means on ``least_sale_days`` or more of the ``days`` days that end
    with the last sale before the pause. The last pause of a barcode ends with
    the ledger's latest day and is still open. Lines without a barcode are left out.
    """
    end = F.lit(latest_day(tables.operations))
    sales = typed_ledger(tables.operations).where(
        (F.col("supplier_oper_name") == types.sale) & F.col("op_day").isNotNull() & (F.col("barcode") != "")
    )
    # One row for each day with sales, however many lines a barcode has.
    sale_days = sales.select("barcode", "op_day").distinct()
    by_day = Window.partitionBy("barcode").orderBy("op_day")
    recent = Window.partitionBy("barcode").orderBy(F.unix_date("op_day")).rangeBetween(1 - days, 0)
    gaps = sale_days.select(
        "barcode", F.date_add("op_day", 1).alias("gap_start"),
        F.lead("op_day").over(by_day).alias("next_sale"),
        F.count(F.lit(1)).over(recent).alias("sale_days_before"),
    ).withColumn("gap_end", F.coalesce(F.date_sub("next_sale", 1), end))
    n_days = F.date_diff("gap_end", "gap_start") + 1
    return gaps.where((n_days >= least_gap) & (F.col("sale_days_before") >= least_sale_days)).select(
        "barcode", "gap_start", "gap_end", n_days.alias("n_days"), "sale_days_before", F.col("next_sale").isNull().alias("still_open")
    )


def product_abc_classes(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    borders: tuple[float, float] = (0.8, 0.95), types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Products in classes A, B and C by their share of the window's revenue.

    Products are ranked by revenue, what buyers paid for sales less returns. A
    product is in class A while those before it make up less than the first of
    ``borders`` of all revenue, in B below the second, else in C, and so are all
    without revenue. ``cum_share`` is the share up to and including the product;
    only positive revenues count.
    """
    w = window if window is not None else report_window(tables.operations, days)
    op, retail = F.col("supplier_oper_name"), F.col("retail")
    signed = F.when(op == types.sale, retail).when(op == types.return_, -retail)
    sold = window_rows(tables.operations, w, types).groupBy("barcode").agg(F.sum(signed).alias("revenue"))
    products = sold.join(match_rows(tables.barcode_match).select("barcode", "qr"), "barcode").groupBy("qr").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    ).withColumn("earned", F.greatest("revenue", F.lit(0.0)))
    ranked = with_total_before(products, [F.desc("revenue"), F.asc("qr")], "earned", "earlier")
    total = ranked.agg(F.sum("earned").alias("total"))
    share = lambda part: F.when(F.col("total") > 0, part / F.col("total"))
    before = share(F.col("earlier"))
    return ranked.crossJoin(F.broadcast(total)).select(
        "qr", "revenue", share(F.col("earlier") + F.col("earned")).alias("cum_share"),
        F.when((F.col("revenue") > 0) & (before < borders[0]), "A").when((F.col("revenue") > 0) & (before < borders[1]), "B").otherwise("C").alias("abc_class"),
    )
