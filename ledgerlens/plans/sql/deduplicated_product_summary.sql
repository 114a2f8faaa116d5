-- The product summary over the first row of each marketplace line.
WITH firsts AS (
  SELECT * FROM metric_rows WHERE row_id IN (SELECT min(row_id) FROM operations GROUP BY rrd_id)
),
dend AS (
  SELECT max(op_day) AS d FROM typed_ops WHERE row_id IN (SELECT min(row_id) FROM operations GROUP BY rrd_id)
),
j AS (
  SELECT coalesce(m.qr, '') AS qr, f.*
  FROM firsts f JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode, dend e
  WHERE f.op_day BETWEEN e.d - 29 AND e.d
)
SELECT qr,
  coalesce(sum(contribution), 0) AS commission_sum,
  coalesce(avg(CASE WHEN is_sr THEN rk END), 0) AS avg_rk,
  coalesce(avg(CASE WHEN is_sr THEN spp_prc END), 0) AS avg_spp,
  coalesce(avg(CASE WHEN is_sr THEN rk END) + avg(CASE WHEN is_sr THEN spp_prc END), 0) AS avg_total
FROM j GROUP BY qr
