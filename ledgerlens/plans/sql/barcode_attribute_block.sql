-- Attributes per report barcode, by first occurrence in the joined rows,
-- which are ordered by ledger row, then map, catalogue and card row.
WITH j AS (
  SELECT f.row_id, f.barcode, f.nm_id, f.sa_name, f.subject_name,
    m.row_id AS mr, CASE WHEN m.row_id IS NOT NULL THEN coalesce(m.qr, '') END AS qr,
    p.row_id AS pr, p.create_date, p.se, p.product_type, p.product, p.link_photo,
    c.row_id AS cr, CASE WHEN c.row_id IS NOT NULL THEN coalesce(c.nmID, '') END AS card_key,
    c.nmID, c.createdAt, c.updatedAt, c.photos
  FROM window_facts f
  LEFT JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
  LEFT JOIN products p ON m.row_id IS NOT NULL AND coalesce(p.qr, '') = coalesce(m.qr, '')
  LEFT JOIN cards c ON coalesce(c.nmID, '') = f.nm_id
),
o AS (SELECT *, row_number() OVER (ORDER BY row_id, mr, pr, cr) AS pos FROM j),
by_barcode AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY pos) AS rn FROM o) WHERE rn = 1
),
by_qr AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY qr ORDER BY pos) AS rn FROM o) WHERE rn = 1
),
by_card AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY card_key ORDER BY pos) AS rn FROM o) WHERE rn = 1
)
SELECT
  coalesce(b.qr, '') AS qr,
  coalesce(q.create_date, '') AS create_date, coalesce(q.se, '') AS se,
  coalesce(q.product_type, '') AS product_type, coalesce(q.product, '') AS product,
  coalesce(q.link_photo, '') AS link_photo,
  '=IMAGE(INDIRECT("RC[-1]"; FALSE))' AS product_image,
  '' AS account,
  coalesce(c.createdAt, '') AS card_created_at,
  coalesce(c.updatedAt, '') AS card_updated_at,
  b.barcode,
  coalesce(c.nmID, '') AS card_id,
  coalesce(c.subject_name, '') AS category,
  b.sa_name AS seller_article,
  CASE
    WHEN c.photos IS NULL OR c.photos = '' THEN ''
    WHEN NOT json_valid(c.photos) THEN ''
    WHEN json_type(c.photos) <> 'ARRAY' THEN ''
    WHEN coalesce(json_type(c.photos, '$[0]'), '') <> 'OBJECT' THEN ''
    WHEN json_exists(c.photos, '$[0].big') THEN coalesce(json_extract_string(c.photos, '$[0].big'), '')
    WHEN json_exists(c.photos, '$[0].url') THEN coalesce(json_extract_string(c.photos, '$[0].url'), '')
    ELSE ''
  END AS card_photo_url,
  '=IMAGE(INDIRECT("RC[-1]"; FALSE))' AS card_image
FROM by_barcode b
LEFT JOIN by_qr q ON q.qr IS NOT DISTINCT FROM b.qr
LEFT JOIN by_card c ON c.card_key IS NOT DISTINCT FROM b.card_key
