-- The operation day as written.
SELECT row_id, op_day FROM typed_ops
