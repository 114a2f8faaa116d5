-- Marketplace lines delivered more than once.
WITH v AS (
  SELECT rrd_id, count(*) AS n_versions FROM (
    SELECT DISTINCT rrd_id, realizationreport_id, barcode, nm_id, sa_name, subject_name, supplier_oper_name,
      rr_dt, retail_amount, ppvz_for_pay, ppvz_spp_prc FROM operations
  ) GROUP BY rrd_id
)
SELECT o.rrd_id, count(*) AS n_copies, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, any_value(v.n_versions) = 1 AS same_content
FROM operations o JOIN v ON v.rrd_id = o.rrd_id
GROUP BY o.rrd_id HAVING count(*) >= 2
