-- For each unmapped barcode, the product that most mapped barcodes of its listings have.
WITH placed AS (
  SELECT DISTINCT barcode, nm_id FROM typed_ops WHERE barcode <> '' AND nm_id <> ''
),
asking AS (
  SELECT DISTINCT barcode FROM typed_ops t
  WHERE barcode <> '' AND NOT EXISTS (SELECT 1 FROM barcode_match m WHERE m.barcode = t.barcode)
),
support AS (
  SELECT a.barcode, m.qr, count(DISTINCT m.barcode) AS n
  FROM asking a JOIN placed p USING (barcode) JOIN placed o USING (nm_id) JOIN barcode_match m ON m.barcode = o.barcode
  WHERE m.qr <> '' GROUP BY a.barcode, m.qr
),
top AS (SELECT barcode, max(n) AS n, count(*) AS n_candidates FROM support GROUP BY barcode)
SELECT a.barcode, (SELECT CASE WHEN count(*) = 1 THEN min(s.qr) END FROM support s WHERE s.barcode = a.barcode AND s.n = t.n) AS suggested_qr,
  coalesce(t.n, 0) AS support, coalesce(t.n_candidates, 0) AS n_candidates
FROM asking a LEFT JOIN top t USING (barcode)
