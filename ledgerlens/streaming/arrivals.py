"""Ledger exports arriving batch by batch, and loading them into tables.

An arrivals folder holds each delivered export in its own ``arrival=<n>``
sub-folder, numbered in load order. The batch loaders below take the
arrivals in order and record each committed arrival in a progress log next
to the target, so a stopped load resumes after the last committed arrival;
writing an arrival again replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.upserts import keep_latest, read_table_or_none, read_upserted, upsert_part
from ledgerlens.sources.tables import OPERATIONS_SCHEMA

ARRIVAL = "arrival"
ARRIVAL_SCHEMA = T.StructType([*OPERATIONS_SCHEMA.fields, T.StructField(ARRIVAL, T.IntegerType())])
LEDGER_COLUMNS = [f.name for f in OPERATIONS_SCHEMA.fields]


def read_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(folder)


def arrival_ids(arrivals: DataFrame) -> list[int]:
    """Arrival numbers present, ascending (answered from the folder names)."""
    return sorted(r[0] for r in arrivals.select(ARRIVAL).distinct().collect())


def _progress_path(target: str) -> str:
    # Folders starting with '_' are skipped by Parquet readers of the target.
    return f"{target}/_progress"


def committed_arrivals(spark: SparkSession, target: str) -> set[int]:
    log = read_table_or_none(spark, _progress_path(target))
    return set() if log is None else {r[0] for r in log.select(ARRIVAL).collect()}


def _commit(spark: SparkSession, target: str, arrival: int) -> None:
    spark.range(1).select(F.lit(arrival).cast("int").alias(ARRIVAL), F.current_timestamp().alias("committed_at")) \
        .write.mode("append").parquet(_progress_path(target))


def append_arrivals(
    spark: SparkSession, folder: str, target: str, stop_after: int | None = None
) -> DataFrame:
    """Append each not yet committed arrival to the ledger table, in order.

    Each arrival is written to its own ``load_arrival=<n>`` partition with
    dynamic overwrite, so an arrival written twice (a crash between write and
    commit) leaves no duplicate rows. ``stop_after`` stops after that many
    arrivals, as an interrupted run would.
    """
    arrivals = read_arrivals(spark, folder)
    done = committed_arrivals(spark, target)
    written = 0
    for a in arrival_ids(arrivals):
        if a in done:
            continue
        if stop_after is not None and written >= stop_after:
            break
        batch = arrivals.where(F.col(ARRIVAL) == a).select(*LEDGER_COLUMNS, F.col(ARRIVAL).alias("load_arrival"))
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_arrival").parquet(target))
        _commit(spark, target, a)
        written += 1
    table = read_table_or_none(spark, target)
    return table.select(*LEDGER_COLUMNS) if table is not None else spark.createDataFrame([], OPERATIONS_SCHEMA)


def merge_latest_arrivals(
    spark: SparkSession, folder: str, target: str, stop_after: int | None = None
) -> DataFrame:
    """Merge each arrival into a table holding one current row per marketplace line id.

    The current row of a line is the one with the greatest ``loaded_at``, ties
    broken by the greatest ``row_id``. Line ids follow no order, so the table is
    stored by arrival: only earlier arrivals with a line that came again are
    rewritten. Merging an arrival again gives the same table.
    """
    arrivals = read_arrivals(spark, folder)
    done = committed_arrivals(spark, target)
    merged = 0
    for a in arrival_ids(arrivals):
        if a in done:
            continue
        if stop_after is not None and merged >= stop_after:
            break
        batch = arrivals.where(F.col(ARRIVAL) == a).select(*LEDGER_COLUMNS)
        upsert_part(spark, target, batch, ["rrd_id"], a, keep_latest(["loaded_at", "row_id"], ["rrd_id"]))
        _commit(spark, target, a)
        merged += 1
    table = read_upserted(spark, target)
    return table.select(*LEDGER_COLUMNS) if table is not None else spark.createDataFrame([], OPERATIONS_SCHEMA)
