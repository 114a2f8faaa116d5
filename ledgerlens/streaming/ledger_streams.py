"""Structured Streaming jobs over ledger exports as they land.

The source is a folder to which the marketplace exports arrive as Parquet
files, in load order; the file source picks them up oldest first. Every job
keeps its progress in a checkpoint under the cluster's checkpoint folder, so a
restart resumes where it stopped:

* append-only results go to the Parquet file sink, which is exactly-once;
* updatable results are written from ``foreachBatch`` by keyed upserts that
  give the same table when a batch is replayed; running sums have no other state;
* per-line state (which marketplace lines were already seen) lives in the
  streaming state store, partitioned by line id, kept without expiry because a
  copy may arrive months later. Large deployments should use the RocksDB
  state store provider.

Each ``run_*`` function drains what has arrived (``availableNow``) and
returns the result table as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.commission import DEFAULT_TYPES, OperationTypes
from ledgerlens.functions.parsing import parse_amount, parse_day, utc_day
from ledgerlens.functions.text import blank_if_null, is_blank
from ledgerlens.operators.ledger import ReportWindow, with_row_metrics
from ledgerlens.operators.lookups import match_rows
from ledgerlens.operators.metrics import rollup, summary_metrics
from ledgerlens.operators.upserts import BUCKET, read_table_or_none, read_upserted, upsert
from ledgerlens.session import checkpoint_root, tables_root
from ledgerlens.sources.sinks import write_table
from ledgerlens.sources.tables import OPERATIONS_SCHEMA, text_columns
from ledgerlens.streaming.arrivals import ARRIVAL_SCHEMA

LEDGER_COLUMNS = [f.name for f in OPERATIONS_SCHEMA.fields]
#: Running sums are stored by operation month: most arriving lines belong to the latest ones.
OPERATION_MONTH = "year(op_day) * 100 + month(op_day)"
DAY_KEYS = ["barcode", "op_day"]


def ledger_stream(spark: SparkSession, source: str, files_per_trigger: int = 1000) -> DataFrame:
    """The ledger exports landing in ``source`` as a stream with the declared schema.

    Exports land in ``arrival=<n>`` sub-folders (see :mod:`ledgerlens.streaming.arrivals`).
    """
    return (
        spark.readStream.schema(ARRIVAL_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
        .select(*LEDGER_COLUMNS)
    )


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _locations(spark: SparkSession, name: str, target: str | None, checkpoint: str | None):
    return (
        target or f"{tables_root(spark)}/{name}",
        checkpoint or f"{checkpoint_root(spark)}/streams/{name}",
    )


# ---------------------------------------------------------------- landing


def run_ledger_to_table(
    spark: SparkSession, source: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Land every arriving ledger line in the ledger table exactly once (NULL text as ``''``)."""
    target, checkpoint = _locations(spark, "ledger_landed", target, checkpoint)
    text = set(text_columns(OPERATIONS_SCHEMA))
    rows = ledger_stream(spark, source).select(
        *[(blank_if_null(c).alias(c) if c in text else F.col(c)) for c in LEDGER_COLUMNS]
    )
    q = (rows.writeStream.format("parquet").option("path", target)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _drain(q)
    return spark.read.parquet(target)


def run_late_line_alerts(
    spark: SparkSession, source: str, max_lag_days: int = 14,
    target: str | None = None, checkpoint: str | None = None,
) -> DataFrame:
    """Flag lines whose UTC load date is more than ``max_lag_days`` after their operation day."""
    target, checkpoint = _locations(spark, "late_line_alerts", target, checkpoint)
    s = ledger_stream(spark, source).withColumn("op_day", parse_day("rr_dt"))
    lag = F.datediff(utc_day("loaded_at"), F.col("op_day"))
    alerts = s.where(F.col("op_day").isNotNull() & (lag > max_lag_days)).select(
        "row_id", "rrd_id", blank_if_null("barcode").alias("barcode"), "op_day", "loaded_at",
        lag.cast("int").alias("lag_days"),
    )
    q = (alerts.writeStream.format("parquet").option("path", target)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _drain(q)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- per-line state


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    # Each micro-batch owns one folder; a replayed batch overwrites its own output.
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def _read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    df = read_table_or_none(spark, folder)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.drop("batch")


def first_arrival_updates(stream: DataFrame) -> DataFrame:
    """Per line id: its first arrival (least ``loaded_at``, then ``row_id``) and when it was first seen.

    A streaming aggregation keyed by ``rrd_id``, so the state store keeps one
    narrow row per line id, partitioned like the shuffle. ``current_timestamp()`` is
    the micro-batch's own time (restored when a batch is replayed), so a line
    first seen in this batch has ``seen_first == seen_last``.
    """
    seen = stream.select("rrd_id", "loaded_at", "row_id", F.current_timestamp().alias("seen_at"))
    return seen.groupBy("rrd_id").agg(
        F.min(F.struct("loaded_at", "row_id")).alias("first"),
        F.min("seen_at").alias("seen_first"),
        F.max("seen_at").alias("seen_last"),
    )


def _new_first_rows(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("seen_first") == F.col("seen_last")).select("rrd_id", "first.*")


def _whole_lines(spark: SparkSession, source: str, firsts: DataFrame) -> DataFrame:
    """The lines of ``source`` that ``firsts`` names by rrd_id, loaded_at and row_id, each once.

    Lines arrive in load order, so the span of load times keeps the read to
    about the files of one batch.
    """
    span = firsts.agg(F.min(F.unix_micros("loaded_at")).alias("first"), F.max(F.unix_micros("loaded_at")).alias("last")).first()
    lines = spark.read.schema(ARRIVAL_SCHEMA).parquet(source).select(*LEDGER_COLUMNS)
    lines = lines.where(F.col("loaded_at").between(*[F.timestamp_micros(F.lit(at).cast("long")) for at in span]))
    # Matched by a range of one value, so that rows are dealt by line id alone, as dropping duplicates needs them.
    named = firsts.select(F.col("rrd_id").alias("_id"), F.struct("loaded_at", "row_id").alias("_first"))
    is_first = F.struct("loaded_at", "row_id").between(F.col("_first"), F.col("_first"))
    return lines.join(named, (F.col("rrd_id") == F.col("_id")) & is_first, "left_semi").dropDuplicates(["rrd_id"])


def run_line_dedup(
    spark: SparkSession, source: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Keep the first arrival of every marketplace line; drop copies arriving at any later time.

    The state per line id survives restarts in the checkpoint, so a copy that
    arrives months later finds its line already seen. It holds the id, load time
    and row only; each micro-batch reads the lines that it saw first from the
    source again and appends them.
    """
    target, checkpoint = _locations(spark, "ledger_first_arrivals", target, checkpoint)
    updates = first_arrival_updates(ledger_stream(spark, source))

    def append(batch: DataFrame, batch_id: int) -> None:
        firsts = _new_first_rows(batch).persist()
        try:
            _write_batch(_whole_lines(spark, source, firsts), target, batch_id)
        finally:
            firsts.unpersist()

    q = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(append).trigger(availableNow=True).start())
    _drain(q)
    return _read_batches(spark, target, OPERATIONS_SCHEMA).select(*LEDGER_COLUMNS)


def run_load_monitor(
    spark: SparkSession, source: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Hourly feed health: lines, unparseable amounts, blank barcodes, re-deliveries.

    Every line of an hour is a re-delivery except the first arrival of each
    line id, so ``n_redelivered`` is the hour's rows minus the first arrivals
    that fell in it. Row flags go to an exactly-once file sink; the per-line
    state reads them from there, so both counts cover the same lines even if
    an export lands in between.
    """
    target, checkpoint = _locations(spark, "load_monitor", target, checkpoint)
    flags = ledger_stream(spark, source).select(
        "rrd_id", "loaded_at", "row_id",
        (parse_amount("retail_amount").isNull() | parse_amount("ppvz_for_pay").isNull()).cast("int").alias("bad"),
        is_blank("barcode").cast("int").alias("blank"),
    )
    flags_q = (flags.writeStream.format("parquet").option("path", f"{target}/row_flags")
               .option("checkpointLocation", f"{checkpoint}/row_flags").trigger(availableNow=True).start())
    _drain(flags_q)
    hour = F.date_trunc("hour", "loaded_at").alias("load_hour")
    lines = spark.readStream.schema(flags.schema).parquet(f"{target}/row_flags").select("rrd_id", "loaded_at", "row_id")
    firsts_q = (first_arrival_updates(lines).writeStream.outputMode("update")
                .option("checkpointLocation", f"{checkpoint}/first_arrivals")
                .foreachBatch(lambda b, i: _write_batch(
                    _new_first_rows(b).select(hour), f"{target}/first_arrivals", i))
                .trigger(availableNow=True).start())
    _drain(firsts_q)
    rows = spark.read.parquet(f"{target}/row_flags").groupBy(hour).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("bad").cast("bigint").alias("n_bad_amount"),
        F.sum("blank").cast("bigint").alias("n_blank_barcode"),
    )
    firsts = _read_batches(spark, f"{target}/first_arrivals", HOUR_SCHEMA).groupBy("load_hour").agg(
        F.count(F.lit(1)).alias("n_first")
    )
    return rows.join(firsts, "load_hour", "left").select(
        "load_hour", "n_rows", "n_bad_amount", "n_blank_barcode",
        (F.col("n_rows") - F.coalesce("n_first", F.lit(0))).cast("bigint").alias("n_redelivered"),
    )


HOUR_SCHEMA = T.StructType([T.StructField("load_hour", T.TimestampType())])


# ---------------------------------------------------------------- running aggregates

#: The micro-batch that a stored sum was last brought up to, and the prefix of the sums before it.
UP_TO, BEFORE = "up_to", "before_"


def _add_sums(spark: SparkSession, target: str, sums: DataFrame, keys: list[str], batch_id: int) -> None:
    """Add the ``sums`` of one micro-batch to the stored ones, which have one row per ``keys``.

    The table is the only state, so memory doesn't grow with the number of keys.
    Each row also keeps its sums before the latest micro-batch of its month: a
    batch that is replayed starts from these and is counted once. What a stream
    with another checkpoint had summed is not added to.
    """
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    this = f"{stream}/{batch_id}"
    added = {f.name: f.dataType for f in sums.schema.fields if f.name not in keys}
    new = sums.select("*", F.lit(None).cast("string").alias(UP_TO),
                      *[F.lit(None).cast(t).alias(BEFORE + c) for c, t in added.items()])

    def combine(rows: DataFrame) -> DataFrame:
        is_new = F.col(UP_TO).isNull()
        earlier = {c: F.when(F.col(UP_TO) == this, F.col(BEFORE + c)).when(~is_new, F.col(c)) for c in added}
        return rows.where(is_new | F.col(UP_TO).startswith(f"{stream}/")).groupBy(*keys, BUCKET).agg(
            *[F.sum(F.when(is_new, F.col(c)).otherwise(earlier[c])).alias(c) for c in added],
            F.lit(this).alias(UP_TO),
            *[F.sum(earlier[c]).alias(BEFORE + c) for c in added],
        )

    upsert(spark, target, new, keys, OPERATION_MONTH, combine)


def _day_partials(stream: DataFrame, types: OperationTypes) -> DataFrame:
    typed = stream.select(
        blank_if_null("barcode").alias("barcode"),
        blank_if_null("supplier_oper_name").alias("supplier_oper_name"),
        parse_day("rr_dt").alias("op_day"),
        parse_amount("retail_amount").alias("retail"),
        parse_amount("ppvz_for_pay").alias("payout"),
        parse_amount("ppvz_spp_prc").alias("spp_prc"),
    ).where(F.col("op_day").isNotNull())
    return with_row_metrics(typed, types)


def run_daily_commission(
    spark: SparkSession, source: str, types: OperationTypes = DEFAULT_TYPES,
    target: str | None = None, checkpoint: str | None = None,
) -> DataFrame:
    """Running commission and rate sums per barcode and operation day, late lines included.

    Every micro-batch adds its sums to those of the table.
    """
    target, checkpoint = _locations(spark, "daily_commission", target, checkpoint)
    f = _day_partials(ledger_stream(spark, source), types).where(types.is_counted("supplier_oper_name"))
    sr = types.is_sale_or_return("supplier_oper_name")
    sums = {
        "commission_sum": F.coalesce(F.sum("contribution"), F.lit(0.0)),
        "rk_sum": F.coalesce(F.sum(F.when(sr, F.col("rk"))), F.lit(0.0)),
        "rk_count": F.count(F.when(sr, F.col("rk"))),
        "n_rows": F.count(F.lit(1)),
    }

    def add(batch: DataFrame, batch_id: int) -> None:
        of_batch = batch.groupBy(*DAY_KEYS).agg(*[total.alias(c) for c, total in sums.items()])
        _add_sums(spark, target, of_batch, DAY_KEYS, batch_id)

    q = (f.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(add).trigger(availableNow=True).start())
    _drain(q)
    table = read_upserted(spark, target)
    return None if table is None else table.select(*DAY_KEYS, *sums)


def run_product_summary(
    spark: SparkSession, source: str, barcode_match: DataFrame, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES, target: str | None = None, checkpoint: str | None = None,
) -> DataFrame:
    """Keep the trailing-window product summary current while ledger lines stream in.

    Running partials per barcode and day (every type, so the latest day of the
    whole ledger is known) grow with each micro-batch; the summary is then
    rebuilt from the partials for the window ending at their latest day and
    replaces the summary table.
    """
    target, checkpoint = _locations(spark, "product_summary_stream", target, checkpoint)
    partials_path, summary_path = f"{target}/partials", f"{target}/summary"
    f = _day_partials(ledger_stream(spark, source), types)
    counted = types.is_counted("supplier_oper_name")
    sr = counted & types.is_sale_or_return("supplier_oper_name")
    partials = [
        F.count(F.when(counted, F.lit(1))).alias("n_rows"),
        F.count(F.when(sr, F.lit(1))).alias("n_sale_return"),
        F.sum(F.when(counted, F.col("contribution"))).alias("contribution_sum"),
        F.sum(F.when(sr, F.col("rk"))).alias("rk_sum"),
        F.count(F.when(sr, F.col("rk"))).alias("rk_n"),
        F.sum(F.when(sr, F.col("spp_prc"))).alias("spp_sum"),
        F.count(F.when(sr, F.col("spp_prc"))).alias("spp_n"),
    ]
    mapping = match_rows(barcode_match).select("barcode", "qr")

    def publish(batch: DataFrame, batch_id: int) -> None:
        _add_sums(spark, partials_path, batch.groupBy(*DAY_KEYS).agg(*partials), DAY_KEYS, batch_id)
        # Only the months of the window are read.
        months = read_upserted(spark, partials_path, keep_place=True)
        latest = months.agg(F.max(BUCKET)).first()[0]
        w = ReportWindow(months.where(F.col(BUCKET) == latest).agg(F.max("op_day")).first()[0], days)
        inside = F.col(BUCKET) >= w.start.year * 100 + w.start.month
        window = months.where(inside & w.contains("op_day") & (F.col("n_rows") > 0)).drop(BUCKET)
        summary = summary_metrics(rollup(window.join(mapping, "barcode"), ["qr"]), ["qr"])
        write_table(summary, summary_path)

    q = (f.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(publish).trigger(availableNow=True).start())
    _drain(q)
    return spark.read.parquet(summary_path)
