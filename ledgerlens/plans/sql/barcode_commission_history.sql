-- Whole-ledger metrics per barcode and month.
SELECT barcode, CAST(date_trunc('month', op_day) AS DATE) AS month, count(*) AS n_rows,
  coalesce(sum(contribution), 0) AS commission_sum,
  coalesce(avg(CASE WHEN is_sr THEN rk END), 0) AS avg_rk
FROM metric_rows GROUP BY 1, 2
