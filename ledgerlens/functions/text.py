"""Text helpers for spreadsheet-exported columns.

Every business cell of the exports is text. A blank cell usually arrives as
``''`` but sometimes as NULL; the reports treat both as the same ``''`` value,
and ``''`` is a real key that groups and joins like any other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_if_null(c: Column | str) -> Column:
    """NULL text becomes ``''``; every other value is kept exactly (no trimming)."""
    return F.coalesce(as_column(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the cell is NULL or ``''`` (exact, no trimming)."""
    return blank_if_null(c) == F.lit("")
