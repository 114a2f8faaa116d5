-- Arrival lag of ledger lines per UTC load day.
WITH t AS (
  SELECT op_day, CAST(loaded_utc AS DATE) AS load_day FROM typed_ops WHERE op_day IS NOT NULL
)
SELECT load_day, count(*) AS n_rows,
  count(*) FILTER (WHERE load_day - op_day > 7) AS n_late,
  CAST(max(load_day - op_day) AS INTEGER) AS max_lag,
  count(*) FILTER (WHERE op_day <= load_day - 8 AND op_day >= load_day - 29) AS n_into_window
FROM t GROUP BY load_day
