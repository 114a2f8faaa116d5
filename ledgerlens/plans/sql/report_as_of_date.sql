-- The product summary as it stood one window before the latest day.
WITH as_of_day AS (SELECT d - 30 AS e FROM ledger_end),
j AS (
  SELECT coalesce(m.qr, '') AS qr, f.*
  FROM metric_rows f JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode, as_of_day a
  WHERE f.op_day BETWEEN a.e - 29 AND a.e AND f.loaded_utc < CAST(a.e + 1 AS TIMESTAMP)
)
SELECT (SELECT e FROM as_of_day) AS as_of, qr,
  coalesce(sum(contribution), 0) AS commission_sum,
  coalesce(avg(CASE WHEN is_sr THEN rk END), 0) AS avg_rk,
  coalesce(avg(CASE WHEN is_sr THEN spp_prc END), 0) AS avg_spp,
  coalesce(avg(CASE WHEN is_sr THEN rk END) + avg(CASE WHEN is_sr THEN spp_prc END), 0) AS avg_total
FROM j GROUP BY qr
