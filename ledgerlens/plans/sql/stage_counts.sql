-- Rows at each stage of the product report.
WITH pj AS (
  SELECT f.*, m.qr FROM window_facts f LEFT JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
),
keys AS (SELECT DISTINCT coalesce(qr, '') AS qr FROM pj WHERE qr IS NOT NULL OR EXISTS (
  SELECT 1 FROM barcode_match m WHERE coalesce(m.barcode, '') = pj.barcode))
SELECT 'operations' AS stage, count(*) AS n_rows FROM operations
UNION ALL SELECT 'barcode_match', count(*) FROM barcode_match
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'window_rows', count(*) FROM pj
UNION ALL SELECT 'report_keys', count(*) FROM keys
UNION ALL SELECT 'report', count(*) FROM keys
