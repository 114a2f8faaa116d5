-- The typed ledger.
SELECT row_id, rrd_id, barcode, nm_id, sa_name, subject_name, supplier_oper_name,
  op_day, retail, payout, spp_prc, loaded_at
FROM typed_ops
