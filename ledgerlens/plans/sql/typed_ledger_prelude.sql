-- Shared definitions of the reference SQL (DuckDB dialect) over the four
-- exports registered as views: the typed ledger, the ledger's last day, and
-- the window facts and whole-ledger facts with their row metrics.
WITH typed_ops AS (
  SELECT
    row_id, rrd_id, realizationreport_id,
    coalesce(barcode, '') AS barcode,
    coalesce(nm_id, '') AS nm_id,
    coalesce(sa_name, '') AS sa_name,
    coalesce(subject_name, '') AS subject_name,
    coalesce(supplier_oper_name, '') AS supplier_oper_name,
    rr_dt, retail_amount, ppvz_for_pay, ppvz_spp_prc,
    CAST(substr(nullif(trim(rr_dt), ''), 1, 10) AS DATE) AS op_day,
    CASE WHEN regexp_matches(trim(replace(retail_amount, ',', '.')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(trim(replace(retail_amount, ',', '.')) AS DOUBLE) END AS retail,
    CASE WHEN regexp_matches(trim(replace(ppvz_for_pay, ',', '.')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(trim(replace(ppvz_for_pay, ',', '.')) AS DOUBLE) END AS payout,
    CASE WHEN regexp_matches(trim(replace(ppvz_spp_prc, ',', '.')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(trim(replace(ppvz_spp_prc, ',', '.')) AS DOUBLE) END AS spp_prc,
    CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_utc,
    loaded_at
  FROM operations
),
ledger_end AS (
  SELECT max(op_day) AS d, max(op_day) - 29 AS s FROM typed_ops
),
metric_rows AS (
  SELECT t.*,
    CASE WHEN retail > 0 THEN (1 - payout / retail) * 100 ELSE 0 END AS rk,
    CASE supplier_oper_name
      WHEN 'Продажа' THEN retail - payout
      WHEN 'Возврат' THEN payout - retail
      WHEN 'Логистика' THEN -payout
      ELSE 0 END AS contribution,
    supplier_oper_name IN ('Продажа', 'Возврат') AS is_sr
  FROM typed_ops t
  WHERE supplier_oper_name IN ('Продажа', 'Возврат', 'Логистика') AND op_day IS NOT NULL
),
window_facts AS (
  SELECT m.* FROM metric_rows m, ledger_end e WHERE m.op_day BETWEEN e.s AND e.d
)
