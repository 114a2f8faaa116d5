-- Operation type names as stored, with counts.
SELECT coalesce(supplier_oper_name, '') AS supplier_oper_name, count(*) AS n_rows,
  count(*) FILTER (WHERE coalesce(barcode, '') = '') AS n_blank_barcode,
  coalesce(supplier_oper_name, '') IN ('Продажа', 'Возврат', 'Логистика') AS counted
FROM operations GROUP BY 1
