"""Lasting changes of a category's commission rate."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.commission import DEFAULT_TYPES, OperationTypes, commission_rate
from ledgerlens.operators.ledger import typed_ledger
from ledgerlens.sources.tables import LedgerTables

LEVELS = "subject_name string, start_day date, end_day date, n_days bigint, mean_rk double, change double"


def level_starts(values: np.ndarray, shortest: int, strictness: float) -> list[int]:
    """Where the periods begin that describe a series best by one level each.

    The best split has the least sum of squared deviations from the periods'
    means plus a price for each period after the first. The price is
    ``strictness`` * ln(n) times the noise, half the mean squared step between
    neighbours. Of equally good splits one with the fewest periods is taken.
    Found exactly, from the best splits of all shorter series.
    """
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    if n < 2 * shortest or noise == 0:
        return [0]
    price = strictness * np.log(n) * noise
    # Centred and summed with extra digits, for the differences of sums below.
    centred = (values - values.mean()).astype(np.longdouble)
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (centred, centred**2))
    total, periods, start = np.full(n + 1, np.inf, np.longdouble), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    total[0], equal = -price, 1e-12 * squares[-1]
    for end in range(shortest, n + 1):
        begin = np.concatenate([[0], np.arange(shortest, end - shortest + 1)])
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        cost = total[begin] + spread + price
        best = np.flatnonzero(cost <= cost.min() + equal)
        best = best[periods[begin[best]].argmin()]
        total[end], periods[end], start[end] = cost[best], periods[begin[best]] + 1, begin[best]
    found, at = [], n
    while at > 0:
        at = int(start[at])
        found.append(at)
    return found[::-1]


def commission_level_periods(
    tables: LedgerTables, shortest: int = 7, strictness: float = 3.0, types: OperationTypes = DEFAULT_TYPES
) -> DataFrame:
    """Periods in which a category's real commission rate on sales kept one level, with the change from the one before.

    The series of a category has the mean rate of each day with sales, over the
    whole ledger. A period has at least ``shortest`` such days. See
    :func:`level_starts` for how they are found. Lines without a category are left out.
    """
    sales = typed_ledger(tables.operations).where(
        (F.col("supplier_oper_name") == types.sale) & F.col("op_day").isNotNull() & (F.col("subject_name") != "")
    )
    daily = sales.groupBy("subject_name", "op_day").agg(F.avg(commission_rate("retail", "payout")).alias("rk")).where("rk IS NOT NULL")

    def periods(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("op_day")
        days, values = series["op_day"].to_numpy(), series["rk"].to_numpy()
        starts = level_starts(values, shortest, strictness)
        ends = [*starts[1:], len(values)]
        means = np.array([values[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame({
            "subject_name": series["subject_name"].iloc[0], "start_day": days[starts], "end_day": days[np.array(ends) - 1],
            "n_days": np.subtract(ends, starts), "mean_rk": means, "change": [None, *np.diff(means)],
        })

    # One row for each day: a category's series stays small however many lines it has.
    return daily.groupBy("subject_name").applyInPandas(periods, LEVELS)
