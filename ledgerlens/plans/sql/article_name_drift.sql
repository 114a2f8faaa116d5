-- Barcodes whose article text varies.
SELECT barcode, count(DISTINCT coalesce(sa_name, '')) AS n_names,
  arg_min(coalesce(sa_name, ''), row_id) AS first_name, count(*) AS n_rows
FROM operations WHERE coalesce(barcode, '') <> ''
GROUP BY barcode HAVING count(DISTINCT coalesce(sa_name, '')) >= 2
