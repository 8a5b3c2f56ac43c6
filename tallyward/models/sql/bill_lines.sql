-- Each bill line once, with its case code and the code that finds its procedure and fee.
SELECT DISTINCT d.*, c.billing_id AS case_code, coalesce(d.billing_id, c.billing_id) AS lookup_code
FROM billing_detail d
LEFT JOIN case_bill_detail c USING (tran_id, sr_id)
