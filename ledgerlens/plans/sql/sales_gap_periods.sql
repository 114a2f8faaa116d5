-- Runs of 7 or more days without a sale, after at least 10 sale days in 30.
WITH days AS (
  SELECT DISTINCT barcode, op_day FROM typed_ops
  WHERE supplier_oper_name = 'Продажа' AND op_day IS NOT NULL AND barcode <> ''
),
pairs AS (
  SELECT barcode, op_day, lead(op_day) OVER (PARTITION BY barcode ORDER BY op_day) AS next_day FROM days
),
gaps AS (
  SELECT p.barcode, p.op_day + 1 AS gap_start, coalesce(p.next_day - 1, e.d) AS gap_end, p.next_day IS NULL AS still_open,
    (SELECT count(*) FROM days d WHERE d.barcode = p.barcode AND d.op_day BETWEEN p.op_day - 29 AND p.op_day) AS sale_days_before
  FROM pairs p, ledger_end e
)
SELECT barcode, gap_start, gap_end, CAST(gap_end - gap_start + 1 AS INTEGER) AS n_days, sale_days_before, still_open
FROM gaps WHERE gap_end - gap_start + 1 >= 7 AND sale_days_before >= 10
