-- Products by revenue, with the running share and the class that follows from the share before each.
WITH s AS (
  SELECT coalesce(m.qr, '') AS qr,
    coalesce(sum(CASE supplier_oper_name WHEN 'Продажа' THEN retail WHEN 'Возврат' THEN -retail END), 0) AS revenue
  FROM window_facts f JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
  GROUP BY 1
),
r AS (
  SELECT qr, revenue, sum(greatest(revenue, 0)) OVER () AS total,
    sum(greatest(revenue, 0)) OVER (ORDER BY revenue DESC, qr ROWS UNBOUNDED PRECEDING) AS running,
    coalesce(sum(greatest(revenue, 0)) OVER (ORDER BY revenue DESC, qr ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM s
)
SELECT qr, revenue, CASE WHEN total > 0 THEN running / total END AS cum_share,
  CASE WHEN revenue <= 0 OR total <= 0 THEN 'C' WHEN earlier / total < 0.8 THEN 'A' WHEN earlier / total < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
