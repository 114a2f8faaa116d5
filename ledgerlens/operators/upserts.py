"""Keyed upserts into a Parquet table, rewriting only the parts a batch touches.

The table is partitioned by an SQL expression over the key, such as a month or
an id range, so that a batch of neighbouring keys touches few parts. A merge
first writes the new content of these parts to the cluster's checkpoint folder
and notes it in the table's merge log; only then does it replace them. If the
run dies while replacing, the next merge or read does it again from there. The
log also holds the expression, which stays the same for the table's life.
Re-applying a batch gives the same table, so a replay leaves no duplicates.

Keys that come in no order would touch every part. For them each batch is a part
of its own (:func:`upsert_part`), and only parts that hold its keys are replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path

BUCKET = "bucket"


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing is there; any other failure to read it stops the job."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _log_path(target: str) -> str:
    # Folders starting with '_' are skipped by Parquet readers of the target.
    return f"{target}/_merges"


def _note(spark: SparkSession, target: str, merges: dict[str, str], replaced: bool) -> None:
    """Log the place of each content; they come from one row and so land in one file, all or none."""
    notes = [F.struct(F.lit(content).alias("content"), F.lit(place).alias("place"), F.lit(replaced).alias("replaced"))
             for content, place in merges.items()]
    spark.range(1).select(F.inline(F.array(*notes))).write.mode("append").parquet(_log_path(target))


def _replace_parts(spark: SparkSession, target: str, content: str, place: str) -> None:
    rows = spark.read.parquet(content)
    if place.startswith(f"{BUCKET}="):  # one whole part, which may have become empty
        rows.write.mode("overwrite").parquet(f"{target}/{place}")
    else:
        (rows.hint("rebalance", F.col(BUCKET))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(target))
    _note(spark, target, {content: place}, True)


def _settled_layout(spark: SparkSession, target: str) -> str | None:
    """The table's partition expression after finishing a merge that was cut short; None for a new table."""
    log = read_table_or_none(spark, _log_path(target))
    if log is None:
        if read_table_or_none(spark, target) is not None:
            raise ValueError(f"{target} holds a table without a merge log")
        return None
    open_merges = log.groupBy("content", "place").agg(F.max("replaced").alias("replaced")).where("NOT replaced")
    for merge in open_merges.collect():
        _replace_parts(spark, target, merge["content"], merge["place"])
    return log.first()["place"]


def upsert(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    keys: list[str],
    place: str,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Merge ``batch`` into ``target`` by ``keys``.

    ``place`` is a whole-number SQL expression over the keys that partitions a
    new table; an existing one keeps its own. ``combine`` reduces the touched
    parts' rows together with the batch (all carrying ``bucket``) to one row
    per key with the same columns; by default a batch row replaces the stored
    row of its key.
    """
    known = _settled_layout(spark, target)
    place = known or place
    new = batch.withColumn(BUCKET, F.expr(f"coalesce(CAST({place} AS BIGINT), -1)")).persist()
    try:
        touched = [r[BUCKET] for r in new.select(BUCKET).distinct().collect()]
        if not touched:
            return
        rows, old = new, spark.read.parquet(target) if known else None
        if combine is None:
            combine = _replace(keys)
            rows = rows.withColumn(_FRESH, F.lit(True))
            old = None if old is None else old.withColumn(_FRESH, F.lit(False))
        both = rows if old is None else old.where(F.col(BUCKET).isin(touched)).unionByName(rows)
        content = scratch_path(spark, "merge")
        combine(both).write.parquet(content)
    finally:
        new.unpersist()
    _note(spark, target, {content: place}, False)
    _replace_parts(spark, target, content, place)


#: Up to so many keys are sent to every task (about 100 MB), so that the rows they are looked up for stay where they are.
MOST_SENT = 1_000_000


def _with_keys(rows: DataFrame, wanted: DataFrame, keys: list[str], how: str, send: bool = False) -> DataFrame:
    """The ``rows`` whose keys are in ``wanted`` (``how``: left_semi) or are not (left_anti); NULL is a key like others."""
    named = wanted.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return rows.join(F.broadcast(named) if send else named, same, how)


def upsert_part(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    keys: list[str],
    part: int,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``batch`` into ``target`` by ``keys`` that come in no order, as part number ``part``.

    Keys that occur again, in the batch or in the table, are found from the key
    columns alone. ``combine`` reduces their rows to one per key, and stored
    parts that held one are replaced. Rows with new keys are then appended as
    they are. If the run dies before that, merging the batch again completes it.
    """
    again = batch.groupBy(*keys).count().where("count > 1").select(*keys, F.lit(part).alias(BUCKET))
    both = batch.withColumn(BUCKET, F.lit(part))
    stored = both.limit(0)
    if _settled_layout(spark, target) is not None:
        stored = spark.read.parquet(target)
        again = again.unionByName(_with_keys(stored.select(*keys, BUCKET), batch, keys, "left_semi"))
        both = stored.unionByName(both)
    content = scratch_path(spark, "merge")
    again.write.parquet(f"{content}/keys")
    again = spark.read.parquet(f"{content}/keys")
    found = {r[BUCKET]: r["count"] for r in again.groupBy(BUCKET).count().collect()}
    touched, send = sorted({part, *found}), sum(found.values()) <= MOST_SENT
    merged = combine(_with_keys(both.where(F.col(BUCKET).isin(touched)), again, keys, "left_semi", send))
    merges = {f"{content}/{BUCKET}={p}": f"{BUCKET}={p}" for p in touched}
    for p, path in zip(touched, merges):
        rest = _with_keys(stored.where(F.col(BUCKET) == p), again, keys, "left_anti", send)
        (rest.unionByName(merged) if p == part else rest).drop(BUCKET).write.parquet(path)
    _note(spark, target, merges, False)
    for path, place in merges.items():
        _replace_parts(spark, target, path, place)
    _with_keys(batch, again, keys, "left_anti", send).write.mode("append").parquet(f"{target}/{BUCKET}={part}")


_FRESH = "_fresh"


def _replace(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    def combine(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in (*keys, _FRESH)]
        pick = F.max(F.struct(F.col(_FRESH), *[F.col(c) for c in rest])).alias("_p")
        return rows.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_p.{c}").alias(c) for c in rest])

    return combine


def keep_latest(order: list[str], keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A ``combine`` keeping, per key, the row with the greatest ``order`` values."""

    def combine(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in (*keys, *order)]
        best = F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_best")
        return rows.groupBy(*keys).agg(best).select(
            *keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]]
        ).select(*rows.columns)

    return combine


def read_upserted(spark: SparkSession, target: str, keep_place: bool = False) -> DataFrame | None:
    """The upserted table (None if nothing was written yet); its partition column is left out unless ``keep_place``."""
    if _settled_layout(spark, target) is None:
        return None
    table = spark.read.parquet(target)
    return table if keep_place else table.drop(BUCKET)
