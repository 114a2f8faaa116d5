-- Window metrics per product family; families by transitive closure over shared qr or nm_id.
WITH RECURSIVE edges AS (
  SELECT DISTINCT coalesce(barcode, '') AS barcode, 'qr:' || coalesce(qr, '') AS grp FROM barcode_match
  WHERE coalesce(barcode, '') <> '' AND coalesce(qr, '') <> ''
  UNION
  SELECT DISTINCT coalesce(barcode, ''), 'nm:' || coalesce(nm_id, '') FROM operations
  WHERE coalesce(barcode, '') <> '' AND coalesce(nm_id, '') <> ''
),
nodes AS (
  SELECT coalesce(barcode, '') AS barcode FROM barcode_match WHERE coalesce(barcode, '') <> ''
  UNION SELECT coalesce(barcode, '') FROM operations WHERE coalesce(barcode, '') <> ''
),
pairs AS (
  SELECT DISTINCT a.barcode AS x, b.barcode AS y FROM edges a JOIN edges b ON a.grp = b.grp
),
reach(node, src) AS (
  SELECT barcode, barcode FROM nodes
  UNION
  SELECT p.y, r.src FROM reach r JOIN pairs p ON p.x = r.node
),
fam AS (SELECT node AS barcode, min(src) AS family FROM reach GROUP BY node),
f AS (SELECT * FROM window_facts WHERE barcode <> '')
SELECT fam.family, count(DISTINCT f.barcode) AS n_barcodes,
  coalesce(sum(contribution), 0) AS commission_sum,
  coalesce(avg(CASE WHEN is_sr THEN rk END), 0) AS avg_rk,
  coalesce(avg(CASE WHEN is_sr THEN spp_prc END), 0) AS avg_spp
FROM f JOIN fam USING (barcode) GROUP BY fam.family
