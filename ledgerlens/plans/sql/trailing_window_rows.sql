-- Counted rows of the window.
SELECT row_id, barcode, supplier_oper_name, op_day, retail, payout, spp_prc FROM window_facts
