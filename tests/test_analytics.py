"""Analytics jobs on small made-up ledgers with planted answers."""

from __future__ import annotations

import datetime as dt
import math

from builders import LOGISTICS, build_tables, ledger_line
from ledgerlens.plans import analytics

START = dt.date(2024, 5, 1)


def test_anomaly_days_flag_only_planted_jumps(spark):
    # Made-up ledger. P1 alternates 20% and 21% for ten days, then jumps to
    # 40% on day 10 and moves by 1.5 points on day 11 (too small). P2 is flat
    # at 10% and jumps to 13% on day 8 (flagged: constant history). P3 has
    # only three earlier days when it jumps (too little history). A logistics
    # line and an unmapped barcode change nothing.
    lines = []

    def add(barcode, day, rate, op=None):
        kw = {"op": op} if op else {}
        lines.append(ledger_line(len(lines), barcode, (START + dt.timedelta(days=day)).isoformat(),
                                 retail=100.0, payout=100.0 - rate, **kw))

    for d in range(10):
        add("p1", d, 20.0 + d % 2)
    add("p1", 10, 40.0)
    add("p1", 11, 22.0)
    for d in range(8):
        add("p2", d, 10.0)
    add("p2", 8, 13.0)
    for d in range(3):
        add("p3", d, 5.0)
    add("p3", 3, 50.0)
    add("p1", 10, 0.0, op=LOGISTICS)
    add("zz", 10, 90.0)
    match = [(1, "p1", "P1", ""), (2, "p2", "P2", ""), (3, "p3", "P3", "")]
    rows = analytics.commission_anomaly_days(build_tables(spark, lines, match)).collect()
    got = {(r["qr"], (r["day"] - START).days): r for r in rows}
    assert set(got) == {("P1", 10), ("P2", 8)}
    p1 = got[("P1", 10)]
    assert math.isclose(p1["base_rk"], 20.5) and p1["n_prev"] == 10 and p1["n_rows"] == 1
    assert math.isclose(p1["jump"], 19.5) and p1["z"] > 3
    p2 = got[("P2", 8)]
    assert p2["base_std"] == 0.0 and p2["z"] is None and math.isclose(p2["jump"], 3.0)
