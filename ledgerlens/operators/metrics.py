"""Commission metrics as mergeable partial sums.

Every summary of the reports is a sum or an unweighted mean over fact rows.
Both decompose into sums and counts, so facts are first reduced to partials at
a fine grain (for example barcode and day) with map-side combining, and the
partials are joined to the lookup tables and rolled up to the report key.
Joining partials instead of raw lines keeps every join and later shuffle small
and free of the ledger's hot keys: a barcode holding a third of all lines
becomes one partial row per map task before anything is shuffled.

A lookup key repeated ``w`` times multiplies the rows it joins; a partial
rolled up with weight ``w`` gives exactly the sums and means over those
multiplied rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.commission import DEFAULT_TYPES, OperationTypes

# Partial columns and how each rolls up: all are sums.
PARTIALS = [
    "n_rows",
    "n_sale_return",
    "contribution_sum",
    "rk_sum",
    "rk_n",
    "spp_sum",
    "spp_n",
]


def metric_partials(
    facts: DataFrame,
    keys: list[str],
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Reduce fact rows (with ``rk``, ``contribution``) to partial sums per ``keys``.

    ``rk`` and ``spp_prc`` only count on sale and return rows; logistics rows
    count in ``n_rows`` and ``contribution_sum`` only.
    """
    sr = types.is_sale_or_return("supplier_oper_name")
    rk = F.when(sr, F.col("rk"))
    spp = F.when(sr, F.col("spp_prc"))
    return facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(sr, F.lit(1))).alias("n_sale_return"),
        F.sum("contribution").alias("contribution_sum"),
        F.sum(rk).alias("rk_sum"),
        F.count(rk).alias("rk_n"),
        F.sum(spp).alias("spp_sum"),
        F.count(spp).alias("spp_n"),
    )


def rollup(partials: DataFrame, keys: list[str], weight: Column | None = None) -> DataFrame:
    """Merge partials to coarser ``keys``, each partial counted ``weight`` times."""
    w = weight if weight is not None else F.lit(1)
    aggs = []
    for c in PARTIALS:
        # Integer counts stay integers; the two money and rate sums stay doubles.
        val = F.col(c) * w
        aggs.append(F.sum(val).alias(c))
    return partials.groupBy(*keys).agg(*aggs)


def _mean(total: str, n: str) -> Column:
    return F.when(F.col(n) > 0, F.col(total) / F.col(n))


def summary_columns() -> list[Column]:
    """The four report metrics as expressions over rolled-up partial columns.

    ``commission_sum`` is the sum of contributions (0 if none); ``avg_rk`` and
    ``avg_spp`` are row means over sales and returns skipping NULLs;
    ``avg_total`` is their sum taken before missing values become 0.
    """
    rk, spp = _mean("rk_sum", "rk_n"), _mean("spp_sum", "spp_n")
    return [
        F.coalesce(F.col("contribution_sum"), F.lit(0.0)).alias("commission_sum"),
        F.coalesce(rk, F.lit(0.0)).alias("avg_rk"),
        F.coalesce(spp, F.lit(0.0)).alias("avg_spp"),
        F.coalesce(rk + spp, F.lit(0.0)).alias("avg_total"),
    ]


def summary_metrics(partials: DataFrame, keys: list[str]) -> DataFrame:
    """The four report metrics (see :func:`summary_columns`) per ``keys``."""
    return partials.select(*keys, *summary_columns())


def daily_measures(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and day: ``RK``, ``SPP`` means (NULL if none) and ``TOTAL = RK + SPP``."""
    rk, spp = _mean("rk_sum", "rk_n"), _mean("spp_sum", "spp_n")
    return partials.select(*keys, rk.alias("RK"), spp.alias("SPP"), (rk + spp).alias("TOTAL"))
