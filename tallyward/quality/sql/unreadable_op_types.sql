-- The applications whose op_type is text but no integer.
SELECT tran_id AS receipt_id, srv_tran_id AS tran_id, srv_sr_id AS sr_id, line_id, op_type, amount, refund_amount
FROM receipt_subdetail
WHERE NOT regexp_full_match(trim(op_type, ' '), '[+-]?[0-9]+')
