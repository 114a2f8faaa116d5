"""Small export tables built in the test, as the readers would deliver them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ledgerlens.functions.commission import LOGISTICS, RETURN, SALE
from ledgerlens.sources.tables import SCHEMAS, LedgerTables

LOADED = dt.datetime(2024, 7, 1, 6, 0, 0)


def amount(x: float | None) -> str | None:
    """A number written the way the ledger writes it: comma as decimal point."""
    return None if x is None else f"{x:.2f}".replace(".", ",")


def ledger_line(
    row_id: int, barcode: str | None, day: str | None, op: str = SALE,
    retail: float | None = 100.0, payout: float | None = 80.0, spp: float | None = 10.0,
    subject: str | None = "Shirts", nm_id: str | None = "1", sa_name: str | None = "A-1",
    report: int = 1,
) -> tuple:
    """One row of the operations export in declared column order."""
    return (
        row_id, row_id, report, barcode, nm_id, sa_name, subject, op, day,
        amount(retail), amount(payout), amount(spp), LOADED,
    )


def build_tables(
    spark: SparkSession,
    operations: list[tuple],
    barcode_match: list[tuple] = (),
    products: list[tuple] = (),
    cards: list[tuple] = (),
) -> LedgerTables:
    """Wrap row lists (declared column order) as the four exports."""
    rows = {
        "operations": operations, "barcode_match": list(barcode_match),
        "products": list(products), "cards": list(cards),
    }
    frames = {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in SCHEMAS}
    return LedgerTables.of(spark, **frames)


__all__ = ["LOGISTICS", "RETURN", "SALE", "amount", "build_tables", "ledger_line"]
