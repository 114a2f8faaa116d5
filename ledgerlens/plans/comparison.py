"""What changes between two versions of a report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.commission import DEFAULT_TYPES, OperationTypes
from ledgerlens.operators.ledger import EmptyLedgerError, report_window
from ledgerlens.plans.reports import SUMMARY_COLUMNS, day_labels, product_figures
from ledgerlens.sources.tables import LedgerTables


def changed_cells(old: DataFrame, new: DataFrame, key: str, tolerance: float = 1e-6) -> DataFrame:
    """Compare two wide tables of numbers by ``key`` and column name.

    One row for each cell that differs by more than ``tolerance``, or is NULL on
    one side only. A key that only one of them has gives a single row, ``added``
    or ``removed``, without a column name. Columns that only one table has, such
    as days outside the other's window, aren't compared. Keys must be unique and
    not NULL.
    """
    shared = [c for c in new.columns if c != key and c in old.columns]
    cells = F.array(*[F.col(f"`{c}`").cast("double") for c in shared]).cast("array<double>")
    both = old.select(key, cells.alias("old_value")).join(new.select(key, cells.alias("new_value")), key, "full")
    both = both.withColumn("column_name", F.array(*map(F.lit, shared)).cast("array<string>"))
    differs = lambda c: ~c.old_value.eqNullSafe(c.new_value) & F.coalesce(F.abs(c.old_value - c.new_value) > tolerance, F.lit(True))
    row = lambda name, change, old_value, new_value: F.struct(
        name.alias("column_name"), F.lit(change).alias("change"), old_value.alias("old_value"), new_value.alias("new_value")
    )
    whole = lambda change: F.array(row(F.lit(""), change, *[F.lit(None).cast("double")] * 2))
    changed = F.transform(
        F.filter(F.arrays_zip("column_name", "old_value", "new_value"), differs),
        lambda c: row(c.column_name, "changed", c.old_value, c.new_value),
    )
    rows = F.when(F.col("old_value").isNull(), whole("added")).when(F.col("new_value").isNull(), whole("removed")).otherwise(changed)
    return both.select(key, F.explode(rows).alias("row")).select(key, "row.*")


def _figures(tables: LedgerTables, days: int, types: OperationTypes) -> DataFrame:
    try:
        window = report_window(tables.operations, days)
    except EmptyLedgerError:
        return tables.spark.createDataFrame([], "qr string")
    return product_figures(tables, window, types).where("qr IS NOT NULL").select("qr", *SUMMARY_COLUMNS, *day_labels(window))


def report_changes(old: LedgerTables, new: LedgerTables, days: int = 30, types: OperationTypes = DEFAULT_TYPES) -> DataFrame:
    """Cells of the product report that change when ``new`` exports replace the ``old`` ones.

    Each report has its own window; only days in both are compared. A ledger
    without any day gives an empty report. See :func:`changed_cells`.
    """
    return changed_cells(_figures(old, days, types), _figures(new, days, types), "qr")
