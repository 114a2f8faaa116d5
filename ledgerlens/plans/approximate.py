"""Approximate and sampled statistics, cheap enough for the whole ledger history.

Distinct counts use the HyperLogLog sketch of Apache DataSketches
(``hll_sketch_agg``), which counts small sets exactly and large ones within
about 0.8% (one standard error), and quantiles use Spark's mergeable
quantile sketch (``percentile_approx``); both aggregate map-side, so no group
is ever gathered in one task. The sampled estimate is the one job that looks
at part of the data on purpose: its sample is the feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.commission import DEFAULT_TYPES, OperationTypes
from ledgerlens.functions.text import blank_if_null
from ledgerlens.operators.ledger import ReportWindow, report_window, typed_ledger, window_facts
from ledgerlens.plans import reports
from ledgerlens.sources.tables import LedgerTables

# log2 of the distinct-count sketch's register count: 2^14 registers give a
# relative standard error of about 0.8%, so a 5% error is six standard errors
# away; one sketch is at most 16 KiB per group and task.
DISTINCT_LG_K = 14
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_barcodes_per_day(tables: LedgerTables, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per operation day: exact rows and the estimated number of distinct barcodes.

    A NULL barcode counts as ``''``, one value like any other. The sketch
    skips empty strings, so every barcode enters it behind a fixed prefix
    (a one-to-one mapping that keeps ``''`` as a value of its own).
    """
    t = typed_ledger(tables.operations).where(F.col("op_day").isNotNull())
    key = F.concat(F.lit("#"), blank_if_null("barcode"))
    return t.groupBy("op_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).cast("double").alias("n_barcodes_est"),
    )


def _window(tables, window, days):
    return window if window is not None else report_window(tables.operations, days)


def approx_rate_quantiles_by_category(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES, accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate median and 90th percentile of the real commission rate of window sales per category."""
    f = window_facts(tables.operations, _window(tables, window, days), types).where(
        (F.col("supplier_oper_name") == types.sale) & (F.col("retail") > 0) & F.col("rk").isNotNull()
    )
    q = F.percentile_approx("rk", [0.5, 0.9], accuracy)
    return f.groupBy("subject_name").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q")).select(
        "subject_name", "n_rows", F.col("q")[0].alias("rk_p50"), F.col("q")[1].alias("rk_p90")
    )


def approx_window_commission_percentiles(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES, accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Quartiles and the 99th percentile of per-product window commission; one row."""
    s = reports.product_commission_summary(tables, window, days, types)
    q = F.percentile_approx("commission_sum", [0.25, 0.5, 0.75, 0.99], accuracy)
    return s.agg(F.count(F.lit(1)).alias("n_products"), q.alias("q")).select(
        "n_products", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])]
    )


def heavy_hitter_barcodes(tables: LedgerTables, min_share: float = 0.01) -> DataFrame:
    """Barcodes holding at least ``min_share`` of all ledger lines, with their share.

    One aggregation pass: counts per barcode combine map-side, so even a
    barcode with a third of all lines costs one partial row per task. The
    total line count is one scalar (Parquet answers it from file metadata).
    """
    total = tables.operations.count()
    counts = tables.operations.groupBy(blank_if_null("barcode").alias("barcode")).agg(
        F.count(F.lit(1)).alias("n")
    )
    share = F.col("n") / F.lit(float(max(total, 1)))
    return counts.where(share >= F.lit(min_share)).select("barcode", share.alias("est_share"))


def sampled_commission_estimate(
    tables: LedgerTables, fraction: float = 0.1, seed: int = 20240630,
    window: ReportWindow | None = None, days: int = 30, types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Estimate window net commission per category from a Bernoulli sample of ledger lines.

    Each line is kept with probability ``fraction``; the Horvitz-Thompson
    estimate scales the sampled sum by ``1 / fraction`` and its standard error
    is ``sqrt((1 - f) / f^2 * sum(x^2))`` over the sampled lines.
    """
    f = window_facts(tables.operations, _window(tables, window, days), types)
    sample = f.sample(withReplacement=False, fraction=fraction, seed=seed)
    x = F.coalesce(F.col("contribution"), F.lit(0.0))
    return sample.groupBy("subject_name").agg(
        F.count(F.lit(1)).alias("n_sampled"),
        (F.sum(x) / F.lit(fraction)).alias("commission_sum_est"),
        F.sqrt(F.sum(x * x) * F.lit((1 - fraction) / fraction ** 2)).alias("commission_sum_stderr"),
    ).select("subject_name", F.lit(fraction).alias("sample_fraction"), "n_sampled",
             "commission_sum_est", "commission_sum_stderr")
