"""Values that hold from a day on, and totals that run over a whole ordered table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root


def with_value_in_force(rows: DataFrame, dated: DataFrame, key: str, day: str, start: str, value: str) -> DataFrame:
    """Add to each row the ``value`` that ``dated`` gives its ``key`` with the latest ``start`` on or before its ``day``.

    NULL if there is none. Of values with the same key and start the greatest
    counts; rows of ``dated`` without a start or value are passed over. Both
    tables are sorted together by key and day and the last value is carried
    forward, so no row meets more than one value. A key's rows come to one
    task: reduce them to one for each day before.
    """
    kind = dict(dated.dtypes)[value]
    own = dict(rows.dtypes)
    marks = dated.where(F.col(start).isNotNull() & F.col(value).isNotNull()).groupBy(key, start).agg(F.max(value).alias("_value"))
    marks = marks.select(
        key, F.col(start).alias("_day"), F.lit(False).alias("_is_row"), "_value",
        F.lit(None).cast(f"struct<{','.join(f'`{c}`:{t}' for c, t in own.items())}>").alias("_row"),
    )
    events = rows.select(
        key, F.col(day).alias("_day"), F.lit(True).alias("_is_row"), F.lit(None).cast(kind).alias("_value"),
        F.struct(*[F.col(c) for c in own]).alias("_row"),
    ).unionByName(marks)
    # A value counts on its first day already: it comes before that day's rows.
    so_far = Window.partitionBy(key).orderBy("_day", "_is_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = events.withColumn("_value", F.last("_value", ignorenulls=True).over(so_far)).where("_is_row")
    return carried.select("_row.*", F.col("_value").alias(value))


def with_total_before(rows: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that come earlier in ``order``, 0 for the first.

    The rows are dealt to ranges of the order. Each range adds up its own rows
    and starts from the sum of the ranges before it, so no task sees them all.
    Rows that are equal in ``order`` must not matter to each other.
    """
    checkpoint_root(rows.sparkSession)
    # Cut here: the ranges are found by sampling, and both uses below need the same ones.
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.sum(value).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(starts, "_range").withColumn(name, F.col(name) + F.col("_start")).drop("_range", "_start")
