-- The balance of each paid bill once everything has arrived.
-- Uses: bill_lines, payer_lines
WITH payments AS (
    SELECT srv_tran_id AS tran_id, count(*) AS applications,
           coalesce(sum(amount), 0) - coalesce(sum(refund_amount), 0) AS paid
    FROM receipt_subdetail
    GROUP BY ALL
)
SELECT tran_id, coalesce(charged, 0) AS billed, coalesce(waived, 0) AS written_off, applications, paid,
       billed - written_off - paid AS balance, ['credit', 'settled', 'open'][sign(balance) + 2] AS status
FROM payments
JOIN (SELECT tran_id, sum(amount) AS charged FROM bill_lines GROUP BY ALL) USING (tran_id)
LEFT JOIN (SELECT tran_id, sum(adjusted_amt) AS waived FROM payer_lines GROUP BY ALL) USING (tran_id)
