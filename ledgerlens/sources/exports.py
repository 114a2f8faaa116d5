"""Importing a ledger that comes as CSV files, with the source order of its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import iso_day_text, parse_amount, parse_day
from ledgerlens.functions.text import blank_if_null
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import CSV_READING, require_columns

TEXT = ["barcode", "nm_id", "sa_name", "subject_name", "supplier_oper_name"]
MEASURES = ["rr_dt", "retail_amount", "ppvz_for_pay", "ppvz_spp_prc"]


def numbered_lines(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The data lines of all CSV files in ``path`` with ``line_no``, counting on from 1 in the order of file names.

    Each file is read by one task, which numbers its lines; how many lines the
    files before it have is added after that. The lines are stored in between:
    Spark may deal the files to tasks in another way each time it reads them.
    """
    raw = spark.read.options(**CSV_READING, mode="FAILFAST").csv(path)
    require_columns(raw, columns, path)
    stored = scratch_path(spark, "csv-lines")
    place = [F.col("_metadata.file_name").alias("__name"), F.col("_metadata.file_path").alias("__path")]
    raw.select(*columns, *place, F.monotonically_increasing_id().alias("__at")).write.parquet(stored)
    lines = spark.read.parquet(stored)
    files = lines.groupBy("__name", "__path").agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    before = Window.orderBy("__name", "__path").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("__path", (F.coalesce(F.sum("__lines").over(before), F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    # One row for each file: the lines themselves needn't be sorted by file to meet it.
    return lines.join(F.broadcast(starts), "__path").select((F.col("__at") + F.col("__shift")).alias("line_no"), *columns)


def import_ledger_csv(spark: SparkSession, path: str, date_format: str | None = None) -> DataFrame:
    """The typed ledger of an export in CSV files, each with a header row.

    ``date_format`` is the layout of operation dates, such as ``dd.MM.yyyy``; by
    default it is ``YYYY-MM-DD``, whatever time follows. Blank dates are NULL,
    and a date in any other layout stops the job. Texts stay as they are, blank
    ones as ``''``. ``line_no`` tells the source order, however the lines are
    spread over files.
    """
    lines = numbered_lines(spark, path, ["rrd_id", *TEXT, *MEASURES])
    if date_format:
        lines = lines.withColumn("rr_dt", iso_day_text("rr_dt", date_format))
    return lines.select(
        "line_no", F.col("rrd_id").cast("long"), *[blank_if_null(c).alias(c) for c in TEXT], parse_day("rr_dt").alias("op_day"),
        parse_amount("retail_amount").alias("retail"), parse_amount("ppvz_for_pay").alias("payout"),
        parse_amount("ppvz_spp_prc").alias("spp_prc"),
    )
