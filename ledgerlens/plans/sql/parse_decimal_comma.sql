-- The three amounts with the comma as decimal point.
SELECT row_id, retail, payout, spp_prc FROM typed_ops
