-- Window metrics per ledger category.
SELECT subject_name, count(*) AS n_rows,
  coalesce(sum(contribution), 0) AS commission_sum,
  coalesce(avg(CASE WHEN is_sr THEN rk END), 0) AS avg_rk,
  coalesce(avg(CASE WHEN is_sr THEN spp_prc END), 0) AS avg_spp,
  coalesce(sum(CASE WHEN supplier_oper_name = 'Продажа' THEN retail END), 0)
    - coalesce(sum(CASE WHEN supplier_oper_name = 'Возврат' THEN retail END), 0) AS retail_sum
FROM window_facts GROUP BY subject_name
