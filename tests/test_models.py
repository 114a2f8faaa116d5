"""Models on small made-up ledgers whose right answer is known by construction."""

from __future__ import annotations

import datetime as dt
import math

from builders import LOGISTICS, RETURN, SALE, build_tables, ledger_line
from ledgerlens.plans import models

END = dt.date(2024, 6, 30)


def _day(i: int) -> str:
    return (END - dt.timedelta(days=i)).isoformat()


def test_forecast_continues_an_exact_linear_trend(spark):
    # Made-up ledger. Product P1 (two barcodes) has a daily rate that rises by
    # 0.5 points a day; P2 sells on one day only; an unmapped barcode and
    # logistics lines must not move either forecast.
    lines, rid = [], 0
    for i in range(30):
        rate = 10.0 + 0.5 * (29 - i)
        for b in ["b1", "b2"]:
            lines.append(ledger_line(rid, b, _day(i), retail=100.0, payout=100.0 - rate))
            rid += 1
        lines.append(ledger_line(rid, "b1", _day(i), op=LOGISTICS, retail=None, payout=33.0))
        rid += 1
        lines.append(ledger_line(rid, "zz", _day(i), retail=100.0, payout=1.0))
        rid += 1
    lines.append(ledger_line(rid, "b3", _day(3), retail=200.0, payout=150.0))
    lines.append(ledger_line(rid + 1, "b3", _day(3), op=RETURN, retail=100.0, payout=95.0))
    match = [(1, "b1", "P1", "10"), (2, "b2", "P1", "10"), (3, "b3", "P2", "5")]
    tables = build_tables(spark, lines, match)

    rows = models.commission_rate_forecast(tables, horizon=7).collect()
    by_qr: dict[str, dict] = {}
    for r in rows:
        by_qr.setdefault(r["qr"], {})[r["day"]] = r
    assert set(by_qr) == {"P1", "P2"}
    for h in range(1, 8):
        day = END + dt.timedelta(days=h)
        p1, p2 = by_qr["P1"][day], by_qr["P2"][day]
        assert math.isclose(p1["rk_forecast"], 10.0 + 0.5 * (29 + h), abs_tol=1e-9)
        assert math.isclose(p1["trend_per_day"], 0.5, abs_tol=1e-9)
        assert p1["n_days"] == 30
        # One day: mean of the sale (25%) and the return (5%), held flat.
        assert math.isclose(p2["rk_forecast"], 15.0, abs_tol=1e-9)
        assert p2["trend_per_day"] == 0.0 and p2["n_days"] == 1
    assert len(rows) == 14


def _weekly_ledger(spark, last: int):
    # Made-up ledger of days 0 to last: dearer weekends, and a lower level from day 60 on.
    lines, rates = [], {}
    for i in range(last + 1):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        for p in range(3):
            rates[f"P{p}", day] = rate = 20.0 + p + 8 * (day.weekday() >= 5) - 6 * (i >= 60) + (i * 7 + p) % 3
            lines += [ledger_line(len(lines) + k, f"b{p}", str(day), payout=100.0 - rate) for k in range(4)]
    return build_tables(spark, lines, [(p, f"b{p}", f"P{p}", "") for p in range(3)]), rates


def test_forecast_beats_the_plain_mean_on_weeks_it_has_not_seen(spark):
    _, rates = _weekly_ledger(spark, 126)
    for last in (112, 119):
        known, so_far = _weekly_ledger(spark, last)
        rows = models.commission_rate_forecast(known).collect()
        plain = {p: sum(r for (q, _), r in so_far.items() if q == p) / (last + 1) for p in ("P0", "P1", "P2")}
        error = sum(abs(r.rk_forecast - rates[r.qr, r.day]) for r in rows) / len(rows)
        plain_error = sum(abs(plain[r.qr] - rates[r.qr, r.day]) for r in rows) / len(rows)
        assert len(rows) == 21 and error < plain_error / 2
        assert {r.method.split()[0] for r in rows} == {"weekly"} and rows[0].held_out_error < rows[0].plain_mean_error


def test_two_days_do_not_make_a_trend(spark):
    lines = [ledger_line(i, "b", _day(1 - i), payout=100.0 - rate) for i, rate in enumerate((10.0, 40.0))]
    rows = models.commission_rate_forecast(build_tables(spark, lines, [(1, "b", "q", "")])).collect()
    assert len(rows) == 7 and all(10 <= r.rk_forecast <= 40 for r in rows)


def test_clusters_separate_products_treated_differently(spark):
    # Made-up ledger: five products with low commission, low discount and no
    # returns, five with high commission, deep discount and half returned.
    lines, match, rid = [], [], 0
    for p in range(10):
        high = p >= 5
        barcode, qr = f"b{p}", f"Q{p}"
        match.append((p, barcode, qr, ""))
        for j in range(8):
            op = RETURN if high and j % 2 else SALE
            rate = (40.0 if high else 5.0) + 0.1 * p
            lines.append(ledger_line(rid, barcode, _day(j), op=op, retail=100.0, payout=100.0 - rate,
                                     spp=30.0 if high else 5.0))
            rid += 1
    tables = build_tables(spark, lines, match)
    rows = models.product_rate_clusters(tables, k=2, seed=1).collect()
    assert sorted(r["qr"] for r in rows) == sorted(f"Q{p}" for p in range(10))
    low = {r["cluster"] for r in rows if int(r["qr"][1:]) < 5}
    high = {r["cluster"] for r in rows if int(r["qr"][1:]) >= 5}
    assert len(low) == 1 and len(high) == 1 and low != high
    assert all(r["distance"] >= 0 for r in rows)
    q9 = next(r for r in rows if r["qr"] == "Q9")
    assert math.isclose(q9["return_rate"], 0.5) and math.isclose(q9["avg_spp"], 30.0)


def test_return_model_learns_a_planted_discount_effect(spark):
    # Made-up ledger: lines with a deep discount are returned four times in
    # five, others one time in five; price and category carry no signal.
    # Lines with no retail and logistics lines are left out of the model.
    lines = []
    for i in range(3000):
        deep = i % 2 == 0
        returned = (i % 5 != 0) if deep else (i % 5 == 0)
        lines.append(ledger_line(
            i, f"b{i % 40}", _day(i % 60), op=RETURN if returned else SALE,
            retail=100.0 + (i % 13), payout=80.0, spp=60.0 if deep else 5.0,
            subject=["Shirts", "Hats", None][i % 3],
        ))
    lines.append(ledger_line(3000, "b1", _day(1), retail=0.0, payout=0.0))
    lines.append(ledger_line(3001, "b1", _day(1), op=LOGISTICS, retail=None, payout=40.0))
    tables = build_tables(spark, lines)
    rows = {r["term"]: r for r in models.return_likelihood_model(tables).collect()}
    assert {"spp_prc", "log_retail", "intercept"} <= set(rows)
    # Log-odds of a return rise by ln(4) - ln(1/4) over 55 discount points.
    assert math.isclose(rows["spp_prc"]["coefficient"], math.log(16) / 55, rel_tol=0.2)
    assert all(abs(rows[t]["coefficient"]) < 0.1 for t in rows if t.startswith("category="))
    any_row = rows["intercept"]
    assert any_row["n_train"] + any_row["n_test"] == 3000
    assert any_row["holdout_auc"] > 0.75
    assert math.isclose(rows["spp_prc"]["odds_ratio"], math.exp(rows["spp_prc"]["coefficient"]))
