-- Lines by the month they are booked in: that of their day, or the first still open when they were loaded.
WITH dated AS (
  SELECT *, CAST(date_trunc('month', op_day) AS DATE) AS op_month FROM typed_ops WHERE op_day IS NOT NULL
),
months AS (
  SELECT CAST(m AS DATE) AS m, m + INTERVAL 1 MONTH + INTERVAL 9 DAY AS closes
  FROM (SELECT unnest(generate_series(
    (SELECT min(op_month) FROM dated)::TIMESTAMP, (SELECT greatest(max(op_month), max(loaded_utc)) FROM dated)::TIMESTAMP, INTERVAL 1 MONTH)) AS m)
),
booked AS (
  SELECT d.*, (SELECT min(m) FROM months WHERE m >= d.op_month AND closes > d.loaded_utc) AS booked_month FROM dated d
)
SELECT booked_month, op_month, supplier_oper_name, count(*) AS n_rows, coalesce(sum(retail), 0) AS retail_sum, coalesce(sum(payout), 0) AS payout_sum
FROM booked GROUP BY ALL
