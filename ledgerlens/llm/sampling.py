"""Bounded, repeatable samples of labelled rows, and the split that keeps rows out of training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash values are compared in thousandths of a thousandth.
STEPS = 1_000_000


def held_out(key: Column) -> Column:
    """A quarter of all keys, told by a checksum of their text: rows that no model learns from."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, or all of them where there are fewer.

    Rows are chosen by a hash of ``key``, so the same table always gives the
    same sample. Rows without a label are left out. One small count per label
    reaches the driver; labels are few by nature.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(STEPS))
    chosen = [
        (F.col(label) == F.lit(value)) & (draw < F.lit(-(-STEPS * per_label // n) if n > per_label else STEPS))
        for value, n in counts
    ]
    return rows.where(reduce(lambda a, b: a | b, chosen, F.lit(False)))
