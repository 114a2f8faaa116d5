-- First window row of each barcode in source order.
SELECT barcode, row_id AS first_row_id, sa_name, nm_id, subject_name, supplier_oper_name, n_rows
FROM (
  SELECT *, count(*) OVER (PARTITION BY barcode) AS n_rows,
    row_number() OVER (PARTITION BY barcode ORDER BY row_id) AS rn
  FROM window_facts
) WHERE rn = 1
