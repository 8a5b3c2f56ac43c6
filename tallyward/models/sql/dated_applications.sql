-- Every application with the earliest day of its receipt, over all its rows and over those that move money.
SELECT a.tran_id AS receipt_id, a.srv_tran_id AS tran_id, a.srv_sr_id AS sr_id, a.line_id,
       coalesce(a.amount, 0) AS amount, r.booked_on, r.paid_on
FROM receipt_subdetail a
LEFT JOIN (
    SELECT receipt_id, min(receipt_date) AS booked_on, min(receipt_date) FILTER (payment_type <> 'A') AS paid_on
    FROM receipt_detail
    GROUP BY ALL
) r ON r.receipt_id = a.tran_id
