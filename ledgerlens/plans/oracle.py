"""Reference SQL for the jobs, in DuckDB's dialect, as an independent check.

Each ``sql/<name>.sql`` states what the job of that name returns, row by row
and without the partial-sum plan the Spark jobs use. It runs over the four
exports registered as views under their own names, after the shared
definitions of ``sql/typed_ledger_prelude.sql``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "typed_ledger_prelude"


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def compose(body: str) -> str:
    """A complete query: the shared definitions, then ``body`` as the result."""
    body = body.strip().rstrip(";")
    return f"{_text(PRELUDE).strip()}\nSELECT * FROM (\n{body}\n) AS result"


def reference_sql(name: str) -> str:
    """The complete reference query for ``name``: shared definitions, then its body."""
    return compose(_text(name))
