-- Mean rate per product in this window and in the one before.
WITH j AS (
  SELECT coalesce(m.qr, '') AS qr, f.*, f.op_day >= e.s AS is_now
  FROM metric_rows f JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode, ledger_end e
  WHERE f.is_sr AND f.op_day BETWEEN e.s - 30 AND e.d
),
s AS (
  SELECT qr, avg(CASE WHEN is_now THEN rk END) AS rk_now, avg(CASE WHEN NOT is_now THEN rk END) AS rk_before
  FROM j GROUP BY qr
)
SELECT qr, rk_now, rk_before, rk_now - rk_before AS delta FROM s
