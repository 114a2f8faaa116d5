-- Window sales and returns with a negative real commission.
SELECT row_id, barcode, supplier_oper_name, op_day, retail, payout, rk
FROM window_facts WHERE is_sr AND retail > 0 AND rk < 0
