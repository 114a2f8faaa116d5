-- Report products whose catalogue row count is not exactly one.
WITH keys AS (
  SELECT DISTINCT coalesce(m.qr, '') AS qr
  FROM window_facts f JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
)
SELECT k.qr, count(p.row_id) AS n_products
FROM keys k LEFT JOIN products p ON coalesce(p.qr, '') = k.qr
GROUP BY k.qr HAVING count(p.row_id) <> 1
