"""The product summary for several seller accounts in one run, each published on its own."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.commission import DEFAULT_TYPES, OperationTypes
from ledgerlens.operators.ledger import EmptyLedgerError, report_window
from ledgerlens.plans.reports import product_commission_summary
from ledgerlens.sources.sinks import write_table
from ledgerlens.sources.tables import LedgerTables

log = logging.getLogger(__name__)

SUMMARY = "account string, window_end date, qr string, commission_sum double, avg_rk double, avg_spp double, avg_total double"
OUTCOME = "account string, failure string"


def _account_folder(out_root: str, kind: str, account: str) -> str:
    return f"{out_root}/{kind}/account-{quote(account, safe='')}"


def publish_account_summaries(
    accounts: dict[str, LedgerTables], out_root: str, days: int = 30, types: OperationTypes = DEFAULT_TYPES, at_once: int = 4
) -> DataFrame:
    """Publish each account's product summary as a table of its own and return those that succeeded.

    An account's window ends on the latest day of its own ledger. Whatever stops
    one account, such as a malformed date, leaves the others alone and its
    earlier table in place; :func:`failed_accounts` names it. An account without
    any day gets an empty table. Running some accounts again replaces only their
    tables. ``at_once`` accounts are worked on side by side.
    """
    if not accounts:
        raise ValueError("no account given")
    spark = next(iter(accounts.values())).spark

    def publish(account: str) -> str | None:
        """The path of the account's table, or None if it failed."""
        tables, path, failure = accounts[account], _account_folder(out_root, "summaries", account), None
        try:
            try:
                window = report_window(tables.operations, days)
                summary = product_commission_summary(tables, window, types=types)
                rows = summary.select(F.lit(account).alias("account"), F.lit(window.end).alias("window_end"), *summary.columns)
            except EmptyLedgerError:
                rows = spark.createDataFrame([], SUMMARY)
            write_table(rows, path)
        except Exception as error:  # one account must not stop the others, whatever is wrong with it
            failure = str(error).partition("\n")[0]
            log.warning("account %s failed: %s", account, failure)
        write_table(spark.createDataFrame([(account, failure)], OUTCOME), _account_folder(out_root, "outcomes", account))
        return None if failure else path

    with ThreadPoolExecutor(at_once) as pool:
        paths = list(filter(None, pool.map(publish, accounts)))
    return spark.read.schema(SUMMARY).parquet(*paths) if paths else spark.createDataFrame([], SUMMARY)


def failed_accounts(spark: SparkSession, out_root: str) -> DataFrame:
    """Accounts whose latest run under ``out_root`` failed: account and failure."""
    outcomes = spark.read.schema(OUTCOME).option("recursiveFileLookup", "true").parquet(f"{out_root}/outcomes")
    return outcomes.where("failure IS NOT NULL")
