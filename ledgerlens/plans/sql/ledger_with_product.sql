-- Ledger rows with every map row of their barcode.
SELECT o.row_id, m.row_id AS match_row_id, m.qr, m."costPrice",
  o.supplier_oper_name, o.rr_dt, o.retail_amount, o.ppvz_for_pay, o.ppvz_spp_prc
FROM operations o LEFT JOIN barcode_match m ON coalesce(m.barcode, '') = coalesce(o.barcode, '')
