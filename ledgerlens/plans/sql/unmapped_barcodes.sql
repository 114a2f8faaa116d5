-- Window barcodes with no map row.
SELECT barcode, count(*) AS n_rows,
  coalesce(sum(CASE WHEN supplier_oper_name = 'Продажа' THEN retail END), 0) AS retail_sum,
  coalesce(sum(contribution), 0) AS commission_sum
FROM window_facts f
WHERE NOT EXISTS (SELECT 1 FROM barcode_match m WHERE coalesce(m.barcode, '') = f.barcode)
GROUP BY barcode
