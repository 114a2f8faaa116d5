-- The product summary's metrics per barcode over the ledger joined to the
-- barcode map, the catalogue and the cards; every repeat multiplies lines.
WITH j AS (
  SELECT f.*
  FROM window_facts f
  LEFT JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
  LEFT JOIN products p ON m.row_id IS NOT NULL AND coalesce(p.qr, '') = coalesce(m.qr, '')
  LEFT JOIN cards c ON coalesce(c.nmID, '') = f.nm_id
)
SELECT barcode,
  coalesce(sum(contribution), 0) AS commission_sum,
  coalesce(avg(CASE WHEN is_sr THEN rk END), 0) AS avg_rk,
  coalesce(avg(CASE WHEN is_sr THEN spp_prc END), 0) AS avg_spp,
  coalesce(avg(CASE WHEN is_sr THEN rk END) + avg(CASE WHEN is_sr THEN spp_prc END), 0) AS avg_total
FROM j GROUP BY barcode
