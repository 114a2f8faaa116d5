-- Rows, distinct keys and blank keys of the three lookup tables.
SELECT 'barcode_match' AS table_name, count(*) AS n_rows, count(DISTINCT coalesce(barcode, '')) AS n_keys,
  count(*) FILTER (WHERE coalesce(barcode, '') = '') AS n_blank_keys, 4 AS n_columns FROM barcode_match
UNION ALL
SELECT 'products', count(*), count(DISTINCT coalesce(qr, '')), count(*) FILTER (WHERE coalesce(qr, '') = ''), 7 FROM products
UNION ALL
SELECT 'cards', count(*), count(DISTINCT coalesce("nmID", '')), count(*) FILTER (WHERE coalesce("nmID", '') = ''), 6 FROM cards
