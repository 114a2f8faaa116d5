-- Seller-wide totals per Monday-start week.
SELECT CAST(date_trunc('week', op_day) AS DATE) AS week,
  coalesce(sum(CASE WHEN supplier_oper_name = 'Продажа' THEN retail END), 0) AS sales_retail,
  coalesce(sum(CASE WHEN supplier_oper_name = 'Возврат' THEN retail END), 0) AS returns_retail,
  coalesce(sum(CASE WHEN supplier_oper_name = 'Логистика' THEN payout END), 0) AS logistics_cost,
  coalesce(sum(contribution), 0) AS commission_sum,
  coalesce(avg(CASE WHEN is_sr THEN rk END), 0) AS avg_rk
FROM metric_rows GROUP BY 1
