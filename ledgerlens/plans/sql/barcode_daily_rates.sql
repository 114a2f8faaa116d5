-- Every barcode of the summary times every window day, over the star join.
WITH j AS (
  SELECT f.*
  FROM window_facts f
  LEFT JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
  LEFT JOIN products p ON m.row_id IS NOT NULL AND coalesce(p.qr, '') = coalesce(m.qr, '')
  LEFT JOIN cards c ON coalesce(c.nmID, '') = f.nm_id
),
keys AS (SELECT DISTINCT barcode FROM j),
days AS (
  SELECT CAST(g.day AS DATE) AS day
  FROM ledger_end e, LATERAL unnest(generate_series(CAST(e.s AS TIMESTAMP), CAST(e.d AS TIMESTAMP), INTERVAL 1 DAY)) AS g(day)
),
daily AS (
  SELECT barcode, op_day AS day, avg(rk) AS rk, avg(spp_prc) AS spp, avg(rk) + avg(spp_prc) AS total
  FROM j WHERE is_sr GROUP BY barcode, op_day
)
SELECT k.barcode, d.day, coalesce(x.rk, 0) AS "RK", coalesce(x.spp, 0) AS "SPP", coalesce(x.total, 0) AS "TOTAL"
FROM keys k CROSS JOIN days d LEFT JOIN daily x ON x.barcode = k.barcode AND x.day = d.day
