-- Window commission per product, on time and restated by later loads.
WITH j AS (
  SELECT coalesce(m.qr, '') AS qr, f.*, f.loaded_utc >= CAST(e.d + 1 AS TIMESTAMP) AS late
  FROM window_facts f JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode, ledger_end e
),
s AS (
  SELECT qr, coalesce(sum(contribution), 0) AS final_sum,
    coalesce(sum(CASE WHEN NOT late THEN contribution END), 0) AS on_time_sum,
    count(*) FILTER (WHERE late) AS late_rows
  FROM j GROUP BY qr
)
SELECT qr, final_sum, on_time_sum, late_rows, final_sum - on_time_sum AS restated FROM s
