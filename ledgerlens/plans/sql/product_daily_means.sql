-- Daily means per product, only for days with sales or returns.
WITH j AS (
  SELECT coalesce(m.qr, '') AS qr, f.*
  FROM window_facts f JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
  WHERE f.is_sr
)
SELECT qr, op_day AS day, avg(rk) AS "RK", avg(spp_prc) AS "SPP", avg(rk) + avg(spp_prc) AS "TOTAL"
FROM j GROUP BY qr, op_day
