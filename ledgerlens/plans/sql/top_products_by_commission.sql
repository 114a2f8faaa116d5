-- The twenty products with the most window commission.
WITH j AS (
  SELECT coalesce(m.qr, '') AS qr, f.*
  FROM window_facts f JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
),
s AS (
  SELECT qr, coalesce(sum(contribution), 0) AS commission_sum,
    coalesce(avg(CASE WHEN is_sr THEN rk END), 0) AS avg_rk
  FROM j GROUP BY qr
),
r AS (SELECT CAST(row_number() OVER (ORDER BY commission_sum DESC, qr) AS INTEGER) AS rank, * FROM s)
SELECT rank, qr, commission_sum, avg_rk FROM r WHERE rank <= 20
