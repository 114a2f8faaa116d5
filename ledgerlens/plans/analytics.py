"""Commission analytics beyond the two reports: categories, trends, margins, outliers.

All of them follow the reports' definitions (amounts, day, window, counted
types, ``rk``, ``contribution``). Jobs keyed by product first reduce ledger
facts to partials per barcode (and period), then join the barcode map, so the
map join and the final shuffle carry partials, never raw ledger lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.commission import DEFAULT_TYPES, OperationTypes
from ledgerlens.functions.parsing import parse_amount
from ledgerlens.operators.ledger import (
    ReportWindow,
    counted_rows,
    report_window,
    typed_ledger,
    window_facts,
    with_row_metrics,
)
from ledgerlens.operators.lookups import first_per_key, match_rows
from ledgerlens.plans import reports
from ledgerlens.sources.tables import LedgerTables


def _window(tables: LedgerTables, window: ReportWindow | None, days: int) -> ReportWindow:
    return window if window is not None else report_window(tables.operations, days)


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def _mean0(c: Column) -> Column:
    return F.coalesce(F.avg(c), F.lit(0.0))


def _by_product(partials: DataFrame, barcode_match: DataFrame, keys: list[str]) -> DataFrame:
    """Join barcode partials to every map row of the barcode and sum per ``qr`` and ``keys``."""
    m = match_rows(barcode_match).select("barcode", "qr")
    sums = [c for c in partials.columns if c not in ("barcode", *keys)]
    return partials.join(m, "barcode").groupBy("qr", *keys).agg(*[F.sum(c).alias(c) for c in sums])


# ---------------------------------------------------------------- by category / article


def category_commission_summary(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Per ledger category over the window: rows, net commission, mean rate and discount, net retail."""
    f = window_facts(tables.operations, _window(tables, window, days), types)
    sr = types.is_sale_or_return("supplier_oper_name")
    op = F.col("supplier_oper_name")
    return f.groupBy("subject_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _sum0(F.col("contribution")).alias("commission_sum"),
        _mean0(F.when(sr, F.col("rk"))).alias("avg_rk"),
        _mean0(F.when(sr, F.col("spp_prc"))).alias("avg_spp"),
        (_sum0(F.when(op == types.sale, F.col("retail")))
         - _sum0(F.when(op == types.return_, F.col("retail")))).alias("retail_sum"),
    )


def seller_article_commission(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Per seller article text over the window: distinct barcodes, net commission, mean rate."""
    f = window_facts(tables.operations, _window(tables, window, days), types)
    sr = types.is_sale_or_return("supplier_oper_name")
    return f.groupBy("sa_name").agg(
        F.count_distinct("barcode").alias("n_barcodes"),
        _sum0(F.col("contribution")).alias("commission_sum"),
        _mean0(F.when(sr, F.col("rk"))).alias("avg_rk"),
    )


# ---------------------------------------------------------------- history and trends


def monthly_commission_by_product(tables: LedgerTables, types: OperationTypes = DEFAULT_TYPES) -> DataFrame:
    """Per ``qr`` and calendar month over the whole ledger: commission, rates, sale and return counts."""
    f = with_row_metrics(counted_rows(tables.operations, types), types).withColumn(
        "month", F.trunc("op_day", "month")
    )
    op = F.col("supplier_oper_name")
    sr = types.is_sale_or_return(op)
    p = f.groupBy("barcode", "month").agg(
        F.sum("contribution").alias("contribution_sum"),
        F.sum(F.when(sr, F.col("rk"))).alias("rk_sum"),
        F.count(F.when(sr, F.col("rk"))).alias("rk_n"),
        F.sum(F.when(sr, F.col("spp_prc"))).alias("spp_sum"),
        F.count(F.when(sr, F.col("spp_prc"))).alias("spp_n"),
        F.count(F.when(op == types.sale, F.lit(1))).alias("n_sales"),
        F.count(F.when(op == types.return_, F.lit(1))).alias("n_returns"),
    )
    q = _by_product(p, tables.barcode_match, ["month"])
    return q.select(
        "qr", "month",
        F.coalesce("contribution_sum", F.lit(0.0)).alias("commission_sum"),
        F.coalesce(F.col("rk_sum") / F.when(F.col("rk_n") > 0, F.col("rk_n")), F.lit(0.0)).alias("avg_rk"),
        F.coalesce(F.col("spp_sum") / F.when(F.col("spp_n") > 0, F.col("spp_n")), F.lit(0.0)).alias("avg_spp"),
        "n_sales", "n_returns",
    )


def barcode_commission_history(tables: LedgerTables, types: OperationTypes = DEFAULT_TYPES) -> DataFrame:
    """Per barcode and month over the whole ledger: rows, net commission, mean rate."""
    f = with_row_metrics(counted_rows(tables.operations, types), types)
    sr = types.is_sale_or_return("supplier_oper_name")
    return f.groupBy("barcode", F.trunc("op_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        _sum0(F.col("contribution")).alias("commission_sum"),
        _mean0(F.when(sr, F.col("rk"))).alias("avg_rk"),
    )


def weekly_commission_trend(tables: LedgerTables, types: OperationTypes = DEFAULT_TYPES) -> DataFrame:
    """Seller-wide totals per week (Monday start) over the whole ledger."""
    f = with_row_metrics(counted_rows(tables.operations, types), types)
    op = F.col("supplier_oper_name")
    sr = types.is_sale_or_return(op)
    return f.groupBy(F.date_trunc("week", "op_day").cast("date").alias("week")).agg(
        _sum0(F.when(op == types.sale, F.col("retail"))).alias("sales_retail"),
        _sum0(F.when(op == types.return_, F.col("retail"))).alias("returns_retail"),
        _sum0(F.when(op == types.logistics, F.col("payout"))).alias("logistics_cost"),
        _sum0(F.col("contribution")).alias("commission_sum"),
        _mean0(F.when(sr, F.col("rk"))).alias("avg_rk"),
    )


def daily_ledger_totals(tables: LedgerTables) -> DataFrame:
    """Per operation day and type as stored: rows, retail and payout sums, rows with a bad amount."""
    t = typed_ledger(tables.operations).where(F.col("op_day").isNotNull())
    return t.groupBy("op_day", "supplier_oper_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _sum0(F.col("retail")).alias("retail_sum"),
        _sum0(F.col("payout")).alias("payout_sum"),
        F.count(F.when(F.col("retail").isNull() | F.col("payout").isNull(), F.lit(1))).alias("n_bad_amounts"),
    )


def commission_by_report(tables: LedgerTables, types: OperationTypes = DEFAULT_TYPES) -> DataFrame:
    """Per weekly marketplace report: rows, distinct lines, payouts by operation type."""
    ops = tables.operations
    op = F.col("supplier_oper_name")
    pay = parse_amount("ppvz_for_pay")
    known = F.coalesce(op.isin(*types.counted), F.lit(False))
    return ops.groupBy("realizationreport_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("rrd_id").alias("n_lines"),
        _sum0(F.when(op == types.sale, pay)).alias("payout_sales"),
        _sum0(F.when(op == types.return_, pay)).alias("payout_returns"),
        _sum0(F.when(op == types.logistics, pay)).alias("payout_logistics"),
        _sum0(F.when(~known, pay)).alias("payout_other"),
    )


def rolling_7day_rates(tables: LedgerTables, types: OperationTypes = DEFAULT_TYPES) -> DataFrame:
    """Trailing 7-day mean rate and discount per ``qr`` for every day of its active span.

    Daily partials per product are densified between the product's first and
    last active day, then a 7-row range frame sums them; the window is
    partitioned by product, so each task holds one product's days, not its rows.
    """
    f = with_row_metrics(counted_rows(tables.operations, types), types)
    sr = types.is_sale_or_return("supplier_oper_name")
    p = f.where(sr).groupBy("barcode", "op_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rk").alias("rk_sum"), F.count("rk").alias("rk_n"),
        F.sum("spp_prc").alias("spp_sum"), F.count("spp_prc").alias("spp_n"),
    )
    daily = _by_product(p, tables.barcode_match, ["op_day"])
    span = daily.groupBy("qr").agg(F.min("op_day").alias("lo"), F.max("op_day").alias("hi"))
    grid = span.select("qr", F.explode(F.sequence("lo", "hi")).alias("op_day"))
    dense = grid.join(daily, ["qr", "op_day"], "left").na.fill(0, ["n", "rk_sum", "rk_n", "spp_sum", "spp_n"])
    w = Window.partitionBy("qr").orderBy(F.unix_date("op_day")).rangeBetween(-6, 0)
    s = {c: F.sum(c).over(w) for c in ["n", "rk_sum", "rk_n", "spp_sum", "spp_n"]}
    return dense.select(
        "qr", F.col("op_day").alias("day"),
        F.when(s["rk_n"] > 0, s["rk_sum"] / s["rk_n"]).alias("rk_7d"),
        F.when(s["spp_n"] > 0, s["spp_sum"] / s["spp_n"]).alias("spp_7d"),
        s["n"].cast("bigint").alias("n_rows_7d"),
    )


# Defaults of the anomaly test: previous active days compared against, the
# fewest of them that make a baseline, the z-score and the smallest jump in
# rate points that count as an anomaly.
ANOMALY_LOOKBACK = 14
ANOMALY_MIN_HISTORY = 5
ANOMALY_Z = 3.0
ANOMALY_MIN_JUMP = 2.0


def commission_anomaly_days(
    tables: LedgerTables, types: OperationTypes = DEFAULT_TYPES,
    lookback: int = ANOMALY_LOOKBACK, min_history: int = ANOMALY_MIN_HISTORY,
    z: float = ANOMALY_Z, min_jump: float = ANOMALY_MIN_JUMP,
) -> DataFrame:
    """Days on which a product's real commission rate jumps against its own recent days.

    Over the whole ledger, each ``qr``'s daily mean rate (sales and returns
    with a rate, through every map row of the barcode, as in the reports) is
    compared with the mean and sample standard deviation of its previous
    ``lookback`` active days. A day is reported when at least ``min_history``
    previous days exist, the jump is at least ``min_jump`` points, and it is at
    least ``z`` standard deviations (any jump counts against a constant
    history). Such days are what a seller disputes with the marketplace.

    The window frame is partitioned by product over its daily partials, so a
    task holds one product's active days, never its ledger lines.
    """
    f = with_row_metrics(counted_rows(tables.operations, types), types)
    p = f.where(types.is_sale_or_return("supplier_oper_name")).groupBy("barcode", "op_day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rk").alias("rk_sum"), F.count("rk").alias("rk_n"),
    )
    daily = _by_product(p, tables.barcode_match, ["op_day"]).where(F.col("rk_n") > 0).select(
        "qr", F.col("op_day").alias("day"), (F.col("rk_sum") / F.col("rk_n")).alias("rk"),
        F.col("n").cast("bigint").alias("n_rows"),
    )
    prev = Window.partitionBy("qr").orderBy("day").rowsBetween(-lookback, -1)
    scored = daily.select(
        "*",
        F.avg("rk").over(prev).alias("base_rk"),
        F.stddev_samp("rk").over(prev).alias("base_std"),
        F.count("rk").over(prev).alias("n_prev"),
    )
    jump = F.col("rk") - F.col("base_rk")
    zscore = F.when(F.col("base_std") > 0, jump / F.col("base_std"))
    return scored.select(
        "qr", "day", "rk", "base_rk", "base_std", "n_prev", jump.alias("jump"), zscore.alias("z"), "n_rows",
    ).where(
        (F.col("n_prev") >= min_history) & (F.abs("jump") >= min_jump)
        & (F.coalesce(F.abs("z") >= z, F.col("base_std") == 0))
    )


# ---------------------------------------------------------------- per product over the window


def _window_barcode_partials(tables, window, types, extra: dict[str, Column]) -> DataFrame:
    f = window_facts(tables.operations, window, types)
    return f.groupBy("barcode").agg(*[c.alias(n) for n, c in extra.items()])


def logistics_cost_share_by_product(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Per ``qr``: logistics payouts, sales retail, and their ratio."""
    op = F.col("supplier_oper_name")
    p = _window_barcode_partials(tables, _window(tables, window, days), types, {
        "logistics_cost": F.sum(F.when(op == types.logistics, F.col("payout"))),
        "sales_retail": F.sum(F.when(op == types.sale, F.col("retail"))),
    })
    q = _by_product(p, tables.barcode_match, [])
    lc, sr = F.coalesce("logistics_cost", F.lit(0.0)), F.coalesce("sales_retail", F.lit(0.0))
    return q.select("qr", lc.alias("logistics_cost"), sr.alias("sales_retail"),
                    F.when(sr > 0, lc / sr).alias("share"))


def return_rate_by_product(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Per ``qr`` with sales or returns: counts and the share of returns."""
    op = F.col("supplier_oper_name")
    p = _window_barcode_partials(tables, _window(tables, window, days), types, {
        "n_sales": F.count(F.when(op == types.sale, F.lit(1))),
        "n_returns": F.count(F.when(op == types.return_, F.lit(1))),
    })
    q = _by_product(p, tables.barcode_match, [])
    total = F.col("n_sales") + F.col("n_returns")
    return q.where(total > 0).select("qr", "n_sales", "n_returns", (F.col("n_returns") / total).alias("return_rate"))


def product_margin_after_commission(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Per ``qr``: net payouts, logistics, net units, unit cost and the margin left.

    The unit cost is that of the joined map row, so it is applied to the
    barcode's net unit count after the partials are joined.
    """
    op = F.col("supplier_oper_name")
    p = _window_barcode_partials(tables, _window(tables, window, days), types, {
        "pay_sales": F.sum(F.when(op == types.sale, F.col("payout"))),
        "pay_returns": F.sum(F.when(op == types.return_, F.col("payout"))),
        "pay_logistics": F.sum(F.when(op == types.logistics, F.col("payout"))),
        "n_sales": F.count(F.when(op == types.sale, F.lit(1))),
        "n_returns": F.count(F.when(op == types.return_, F.lit(1))),
    })
    m = match_rows(tables.barcode_match).select("barcode", "qr", parse_amount("costPrice").alias("cost"))
    j = p.join(m, "barcode")
    units = F.col("n_sales") - F.col("n_returns")
    q = j.groupBy("qr").agg(
        _sum0(F.col("pay_sales")).alias("ps"),
        _sum0(F.col("pay_returns")).alias("pr"),
        _sum0(F.col("pay_logistics")).alias("logistics"),
        F.sum(units).alias("units_net"),
        _sum0(F.col("cost") * units).alias("cost_total"),
        F.sum(F.when(F.col("cost").isNull(), F.col("n_sales") + F.col("n_returns")).otherwise(0))
        .alias("n_missing_cost"),
    )
    payout_net = F.col("ps") - F.col("pr")
    return q.select(
        "qr", payout_net.alias("payout_net"), "logistics", F.col("units_net").cast("bigint"),
        "cost_total", (payout_net - F.col("logistics") - F.col("cost_total")).alias("margin"),
        F.col("n_missing_cost").cast("bigint"),
    )


def product_rate_change(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Per ``qr``: mean rate in the current window, in the window before, and the change."""
    now = _window(tables, window, days)
    both = ReportWindow(now.end, 2 * now.days)
    f = window_facts(tables.operations, both, types)
    sr = types.is_sale_or_return("supplier_oper_name")
    cur = F.col("op_day") >= F.lit(now.start)
    p = f.where(sr).groupBy("barcode").agg(
        F.sum(F.when(cur, F.col("rk"))).alias("now_sum"),
        F.count(F.when(cur, F.col("rk"))).alias("now_n"),
        F.sum(F.when(~cur, F.col("rk"))).alias("before_sum"),
        F.count(F.when(~cur, F.col("rk"))).alias("before_n"),
        F.count(F.when(cur, F.lit(1))).alias("now_rows"),
        F.count(F.when(~cur, F.lit(1))).alias("before_rows"),
    )
    q = _by_product(p, tables.barcode_match, [])
    rk_now = F.when(F.col("now_n") > 0, F.col("now_sum") / F.col("now_n"))
    rk_before = F.when(F.col("before_n") > 0, F.col("before_sum") / F.col("before_n"))
    return q.where((F.col("now_rows") + F.col("before_rows")) > 0).select(
        "qr", rk_now.alias("rk_now"), rk_before.alias("rk_before"), (rk_now - rk_before).alias("delta")
    )


def window_restatement(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Per ``qr``: window commission, the part loaded by the window's end, and the late remainder."""
    w = _window(tables, window, days)
    cutoff = dt.datetime.combine(w.end + dt.timedelta(days=1), dt.time(0, 0), tzinfo=dt.timezone.utc)
    late = F.col("loaded_at") >= F.lit(cutoff)
    f = window_facts(tables.operations, w, types)
    p = f.groupBy("barcode").agg(
        F.sum("contribution").alias("final"),
        F.sum(F.when(~late, F.col("contribution"))).alias("on_time"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
    )
    q = _by_product(p, tables.barcode_match, [])
    final = F.coalesce("final", F.lit(0.0))
    on_time = F.coalesce("on_time", F.lit(0.0))
    return q.select("qr", final.alias("final_sum"), on_time.alias("on_time_sum"),
                    F.col("late_rows").cast("bigint"), (final - on_time).alias("restated"))


def top_products_by_commission(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES, top: int = 20,
) -> DataFrame:
    """The ``top`` products by net commission (ties by ``qr``), ranked from 1."""
    s = reports.product_commission_summary(tables, window, days, types)
    best = s.orderBy(F.col("commission_sum").desc(), F.col("qr").asc()).limit(top)
    # The ranking window runs over at most ``top`` rows, after the limit.
    rank = F.row_number().over(Window.orderBy(F.col("commission_sum").desc(), F.col("qr").asc()))
    return best.select(rank.cast("int").alias("rank"), "qr", "commission_sum", "avg_rk")


def report_as_of_date(
    tables: LedgerTables, as_of: dt.date | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """The product summary as it stood on ``as_of``: window ending then, lines loaded by then.

    Without ``as_of`` the job audits the previous window: one window length
    before the latest ledger day.
    """
    if as_of is None:
        as_of = report_window(tables.operations, days).end - dt.timedelta(days=days)
    cutoff = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(0, 0), tzinfo=dt.timezone.utc)
    seen = tables.with_frame("operations", tables.operations.where(F.col("loaded_at") < F.lit(cutoff)))
    s = reports.product_commission_summary(seen, ReportWindow(as_of, days), types=types)
    return s.select(F.lit(as_of).alias("as_of"), *s.columns)


#: The cells of a ledger line that the summaries read.
SUMMARY_CELLS = ["barcode", "supplier_oper_name", "rr_dt", "retail_amount", "ppvz_for_pay", "ppvz_spp_prc"]


def deduplicated_product_summary(
    tables: LedgerTables, days: int = 30, types: OperationTypes = DEFAULT_TYPES
) -> DataFrame:
    """The product summary over the ledger with each marketplace line once (its first row).

    Lines are shuffled with the cells that the summary reads; the others are left empty.
    """
    ops = tables.operations
    window = report_window(first_per_key(ops, ["rrd_id"], ["row_id"], ["rr_dt"]), days)
    first = first_per_key(ops, ["rrd_id"], ["row_id"], SUMMARY_CELLS)
    lines = first.select(
        *[c if c in first.columns else F.lit(None).cast(kind).alias(c) for c, kind in ops.dtypes]
    )
    return reports.product_commission_summary(tables.with_frame("operations", lines), window, types=types)


def unmapped_barcodes(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Window barcodes with no map row: rows, sales retail, net commission."""
    op = F.col("supplier_oper_name")
    p = _window_barcode_partials(tables, _window(tables, window, days), types, {
        "n_rows": F.count(F.lit(1)),
        "retail_sum": _sum0(F.when(op == types.sale, F.col("retail"))),
        "commission_sum": _sum0(F.col("contribution")),
    })
    m = match_rows(tables.barcode_match).select("barcode")
    return p.join(m, "barcode", "left_anti")


def barcode_product_reconciliation(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Per ``qr``: product-level commission vs. the sum over barcodes first mapped to it."""
    w = _window(tables, window, days)
    product = reports.product_commission_summary(tables, w, types=types).select(
        "qr", F.col("commission_sum").alias("product_sum")
    )
    barcode = reports.barcode_commission_summary(tables, w, types=types)
    first_qr = first_per_key(match_rows(tables.barcode_match), ["barcode"], ["match_row_id"], ["qr"])
    per_qr = barcode.join(first_qr, "barcode").groupBy("qr").agg(F.sum("commission_sum").alias("barcode_sum"))
    bs = F.coalesce("barcode_sum", F.lit(0.0))
    return product.join(per_qr, "qr", "left").select(
        "qr", "product_sum", bs.alias("barcode_sum"), (bs - F.col("product_sum")).alias("diff")
    )
