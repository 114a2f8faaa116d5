-- Product commission against the sum over barcodes first mapped to the product.
WITH pj AS (
  SELECT coalesce(m.qr, '') AS qr, f.contribution
  FROM window_facts f JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
),
ps AS (SELECT qr, coalesce(sum(contribution), 0) AS product_sum FROM pj GROUP BY qr),
bj AS (
  SELECT f.barcode, f.contribution
  FROM window_facts f
  LEFT JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
  LEFT JOIN products p ON m.row_id IS NOT NULL AND coalesce(p.qr, '') = coalesce(m.qr, '')
  LEFT JOIN cards c ON coalesce(c."nmID", '') = f.nm_id
),
bs AS (SELECT barcode, coalesce(sum(contribution), 0) AS s FROM bj GROUP BY barcode),
fq AS (
  SELECT barcode, qr FROM (
    SELECT coalesce(barcode, '') AS barcode, coalesce(qr, '') AS qr,
      row_number() OVER (PARTITION BY coalesce(barcode, '') ORDER BY row_id) AS rn
    FROM barcode_match) WHERE rn = 1
),
per_qr AS (SELECT fq.qr, sum(bs.s) AS barcode_sum FROM bs JOIN fq ON fq.barcode = bs.barcode GROUP BY fq.qr)
SELECT ps.qr, ps.product_sum, coalesce(per_qr.barcode_sum, 0) AS barcode_sum,
  coalesce(per_qr.barcode_sum, 0) - ps.product_sum AS diff
FROM ps LEFT JOIN per_qr ON per_qr.qr = ps.qr
