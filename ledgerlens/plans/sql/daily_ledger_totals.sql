-- Totals per operation day and type.
SELECT op_day, supplier_oper_name, count(*) AS n_rows,
  coalesce(sum(retail), 0) AS retail_sum, coalesce(sum(payout), 0) AS payout_sum,
  count(*) FILTER (WHERE retail IS NULL OR payout IS NULL) AS n_bad_amounts
FROM typed_ops WHERE op_day IS NOT NULL GROUP BY op_day, supplier_oper_name
