"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from tables_under_test import data_root, duck
from helpers import assert_same_rows
from ledgerlens import jobs
from ledgerlens.plans.oracle import available, reference_sql

FOLDERS = ["sf0.001", "odd"]

# Jobs that must stop when a report product is missing from, or repeated in,
# the catalogue (the stage counts run the product report itself); the
# reference SQL of the pre-flight check says when.
STRICT = {"product_attribute_block", "product_commission_report", "stage_counts"}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, folder):
    path = data_root() / folder
    if not path.exists():
        pytest.skip(f"no {folder} tables")
    job = getattr(jobs, name)
    con = duck(str(path))
    try:
        expected = con.execute(reference_sql(name)).fetchall()
    except Exception as err:
        pytest.fail(f"reference SQL failed: {err}")
    if name in STRICT:
        missing = con.execute(reference_sql("products_missing_for_report")).fetchall()
        if missing:
            with pytest.raises(Exception, match="catalogue rows"):
                job(spark, str(path)).collect()
            return
    assert_same_rows(job(spark, str(path)).collect(), expected, name)
