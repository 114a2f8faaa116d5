-- Catalogue attributes of each report product (exactly one catalogue row each).
WITH keys AS (
  SELECT DISTINCT coalesce(m.qr, '') AS qr
  FROM window_facts f JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
)
SELECT k.qr,
  coalesce(p.create_date, '') AS create_date, coalesce(p.se, '') AS se,
  coalesce(p.product_type, '') AS product_type, coalesce(p.product, '') AS product,
  coalesce(p.link_photo, '') AS link_photo,
  '=IMAGE(INDIRECT("RC[-1]"; FALSE))' AS product_image
FROM keys k JOIN products p ON coalesce(p.qr, '') = k.qr
