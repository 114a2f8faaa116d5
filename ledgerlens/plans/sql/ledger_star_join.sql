-- Ledger rows joined to map, catalogue and cards, every match kept. Only the ledger's missing keys count as ''.
SELECT o.row_id, m.row_id AS match_row_id, p.row_id AS product_row_id, c.row_id AS card_row_id,
  o.barcode, m.qr, o.nm_id, o.subject_name, o.sa_name, o.supplier_oper_name, o.rr_dt
FROM operations o
LEFT JOIN barcode_match m ON m.barcode = coalesce(o.barcode, '')
LEFT JOIN products p ON p.qr = m.qr
LEFT JOIN cards c ON c."nmID" = coalesce(o.nm_id, '')
