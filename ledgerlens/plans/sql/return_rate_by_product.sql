-- Share of returns per product.
WITH j AS (
  SELECT coalesce(m.qr, '') AS qr, f.*
  FROM window_facts f JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
  WHERE f.is_sr
)
SELECT qr,
  count(*) FILTER (WHERE supplier_oper_name = 'Продажа') AS n_sales,
  count(*) FILTER (WHERE supplier_oper_name = 'Возврат') AS n_returns,
  count(*) FILTER (WHERE supplier_oper_name = 'Возврат') / count(*) AS return_rate
FROM j GROUP BY qr
