-- Logistics payouts against sales retail per product.
WITH j AS (
  SELECT coalesce(m.qr, '') AS qr, f.*
  FROM window_facts f JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
),
s AS (
  SELECT qr,
    coalesce(sum(CASE WHEN supplier_oper_name = 'Логистика' THEN payout END), 0) AS logistics_cost,
    coalesce(sum(CASE WHEN supplier_oper_name = 'Продажа' THEN retail END), 0) AS sales_retail
  FROM j GROUP BY qr
)
SELECT qr, logistics_cost, sales_retail,
  CASE WHEN sales_retail > 0 THEN logistics_cost / sales_retail END AS share
FROM s
