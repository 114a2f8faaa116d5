-- Keys repeated in a lookup table, with the number of distinct versions.
WITH k AS (
  SELECT 'barcode_match' AS table_name, coalesce(barcode, '') AS key, row_id FROM barcode_match
  UNION ALL SELECT 'products', coalesce(qr, ''), row_id FROM products
  UNION ALL SELECT 'cards', coalesce("nmID", ''), row_id FROM cards
),
v AS (
  SELECT table_name, key, count(*) AS n_versions FROM (
    SELECT DISTINCT 'barcode_match' AS table_name, coalesce(barcode, '') AS key, barcode, qr, "costPrice", NULL, NULL, NULL FROM barcode_match
    UNION ALL SELECT DISTINCT 'products', coalesce(qr, ''), qr, create_date, se, product_type, product, link_photo FROM products
    UNION ALL SELECT DISTINCT 'cards', coalesce("nmID", ''), "nmID", "createdAt", "updatedAt", description, photos, NULL FROM cards
  ) GROUP BY table_name, key
)
SELECT k.table_name, k.key, count(*) AS n_rows, any_value(v.n_versions) AS n_versions, min(k.row_id) AS first_row_id
FROM k JOIN v ON v.table_name = k.table_name AND v.key = k.key
GROUP BY k.table_name, k.key HAVING count(*) >= 2
