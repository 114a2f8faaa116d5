"""Versions of the catalogue's products, kept from one catalogue export to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import blank_if_null
from ledgerlens.operators.lookups import first_per_key
from ledgerlens.operators.upserts import read_table_or_none, read_upserted, upsert
from ledgerlens.plans.reports import PRODUCT_ATTRIBUTES

VERSION = ["qr", "valid_from", "valid_to", *PRODUCT_ATTRIBUTES]
#: Versions are stored by the month in which they began, so that an export rewrites few of them.
PLACE = "year(valid_from) * 12 + month(valid_from)"


def catalogue_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions in the history at ``path``: qr, valid_from, valid_to (NULL while valid) and the attributes."""
    history = read_upserted(spark, f"{path}/versions")
    if history is None:
        columns = ", ".join(f"{c} {'date' if c.startswith('valid') else 'string'}" for c in VERSION)
        return spark.createDataFrame([], columns)
    return history.select(VERSION)


def apply_catalogue_export(spark: SparkSession, path: str, products: DataFrame, day: dt.date) -> None:
    """Bring the history at ``path`` up to the catalogue export ``products`` of ``day``.

    A product that is new or has changed attributes gets a version from ``day``
    on; one that has changed or gone has its last version end there. Of several
    rows for a product the first in source order counts.

    Exports are applied in the order of their days. The latest may be applied
    again, which changes nothing and completes a run that was cut short. An
    earlier one, or other rows for the same day, stop the job.
    """
    applied = read_table_or_none(spark, f"{path}/exports")
    latest = applied.agg(F.max("day")).first()[0] if applied is not None else None
    if latest and day < latest:
        raise ValueError(f"the catalogue history has an export of {latest} already; that of {day} comes too late")
    rows = products.select("row_id", *[blank_if_null(c).alias(c) for c in ("qr", *PRODUCT_ATTRIBUTES)])
    now = first_per_key(rows, ["qr"], ["row_id"], PRODUCT_ATTRIBUTES).select("qr", F.struct(*PRODUCT_ATTRIBUTES).alias("now"))
    valid = catalogue_history(spark, path).where("valid_to IS NULL").select(
        "qr", "valid_from", F.struct(*PRODUCT_ATTRIBUTES).alias("before")
    )
    changed = valid.join(now, "qr", "full").where("NOT (before <=> now)")
    version = lambda start, end, attributes: F.struct(
        start.alias("valid_from"), end.cast("date").alias("valid_to"), *[F.col(attributes)[c].alias(c) for c in PRODUCT_ATTRIBUTES]
    )
    ended = F.when(F.col("before").isNotNull(), version(F.col("valid_from"), F.lit(day), "before"))
    begun = F.when(F.col("now").isNotNull(), version(F.lit(day), F.lit(None), "now"))
    if day == latest and not changed.isEmpty():
        raise ValueError(f"the catalogue export of {day} was applied before with other rows")
    batch = changed.select("qr", F.explode(F.array_compact(F.array(ended, begun))).alias("version")).select("qr", "version.*")
    upsert(spark, f"{path}/versions", batch.select(VERSION), ["qr", "valid_from"], PLACE)
    if day != latest:
        spark.range(1).select(F.lit(day).alias("day")).write.mode("append").parquet(f"{path}/exports")
