-- Trailing seven-day means per product for every day of its active span.
WITH j AS (
  SELECT coalesce(m.qr, '') AS qr, f.op_day, f.rk, f.spp_prc
  FROM metric_rows f JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
  WHERE f.is_sr
),
span AS (SELECT qr, min(op_day) AS lo, max(op_day) AS hi FROM j GROUP BY qr),
days AS (
  SELECT s.qr, CAST(g.day AS DATE) AS day
  FROM span s, LATERAL unnest(generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS g(day)
)
SELECT d.qr, d.day, avg(j.rk) AS rk_7d, avg(j.spp_prc) AS spp_7d, count(j.qr) AS n_rows_7d
FROM days d LEFT JOIN j ON j.qr = d.qr AND j.op_day BETWEEN d.day - 6 AND d.day
GROUP BY d.qr, d.day
