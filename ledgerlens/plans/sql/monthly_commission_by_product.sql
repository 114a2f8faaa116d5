-- Whole-ledger metrics per product and month.
WITH j AS (
  SELECT coalesce(m.qr, '') AS qr, CAST(date_trunc('month', f.op_day) AS DATE) AS month, f.*
  FROM metric_rows f JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
)
SELECT qr, month, coalesce(sum(contribution), 0) AS commission_sum,
  coalesce(avg(CASE WHEN is_sr THEN rk END), 0) AS avg_rk,
  coalesce(avg(CASE WHEN is_sr THEN spp_prc END), 0) AS avg_spp,
  count(*) FILTER (WHERE supplier_oper_name = 'Продажа') AS n_sales,
  count(*) FILTER (WHERE supplier_oper_name = 'Возврат') AS n_returns
FROM j GROUP BY qr, month
