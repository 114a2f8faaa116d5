-- Days on which a product's daily mean rate (sales and returns, through every
-- map row of the barcode) jumps against its previous 14 active days: at least
-- 5 such days, a jump of at least 2 points and at least 3 standard deviations
-- (any such jump against a constant history).
WITH d AS (
  SELECT coalesce(m.qr, '') AS qr, f.op_day AS day, avg(f.rk) AS rk, count(*) AS n_rows
  FROM metric_rows f JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
  WHERE f.is_sr
  GROUP BY 1, 2
  HAVING count(f.rk) > 0
),
s AS (
  SELECT *,
    avg(rk) OVER w AS base_rk,
    stddev_samp(rk) OVER w AS base_std,
    count(rk) OVER w AS n_prev
  FROM d
  WINDOW w AS (PARTITION BY qr ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT qr, day, rk, base_rk, base_std, n_prev, rk - base_rk AS jump,
  CASE WHEN base_std > 0 THEN (rk - base_rk) / base_std END AS z, n_rows
FROM s
WHERE n_prev >= 5 AND abs(rk - base_rk) >= 2.0
  AND (base_std = 0 OR abs(rk - base_rk) / base_std >= 3.0)
