-- Every product of the summary times every window day, gaps as 0.
WITH j AS (
  SELECT coalesce(m.qr, '') AS qr, f.*
  FROM window_facts f JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
),
keys AS (SELECT DISTINCT qr FROM j),
days AS (
  SELECT CAST(g.day AS DATE) AS day
  FROM ledger_end e, LATERAL unnest(generate_series(CAST(e.s AS TIMESTAMP), CAST(e.d AS TIMESTAMP), INTERVAL 1 DAY)) AS g(day)
),
daily AS (
  SELECT qr, op_day AS day, avg(rk) AS rk, avg(spp_prc) AS spp, avg(rk) + avg(spp_prc) AS total
  FROM j WHERE is_sr GROUP BY qr, op_day
)
SELECT k.qr, d.day, coalesce(x.rk, 0) AS "RK", coalesce(x.spp, 0) AS "SPP", coalesce(x.total, 0) AS "TOTAL"
FROM keys k CROSS JOIN days d LEFT JOIN daily x ON x.qr = k.qr AND x.day = d.day
