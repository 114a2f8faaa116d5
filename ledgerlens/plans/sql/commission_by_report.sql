-- Totals per marketplace report over all rows.
SELECT realizationreport_id, count(*) AS n_rows, count(DISTINCT rrd_id) AS n_lines,
  coalesce(sum(CASE WHEN supplier_oper_name = 'Продажа' THEN payout END), 0) AS payout_sales,
  coalesce(sum(CASE WHEN supplier_oper_name = 'Возврат' THEN payout END), 0) AS payout_returns,
  coalesce(sum(CASE WHEN supplier_oper_name = 'Логистика' THEN payout END), 0) AS payout_logistics,
  coalesce(sum(CASE WHEN supplier_oper_name NOT IN ('Продажа', 'Возврат', 'Логистика') THEN payout END), 0) AS payout_other
FROM typed_ops GROUP BY realizationreport_id
