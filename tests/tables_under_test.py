"""Where the test tables lie, and DuckDB views of them."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb

TABLES = ["operations", "barcode_match", "products", "cards"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
