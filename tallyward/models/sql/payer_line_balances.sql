-- What is open and what was paid on each payer line.
-- Uses: payer_lines, open_items
WITH owed AS (
    SELECT tran_id, sr_id, line_id, sum(open_amount) AS open_balance FROM open_items GROUP BY ALL
),
received AS (
    SELECT a.srv_tran_id AS tran_id, a.srv_sr_id AS sr_id, a.line_id, sum(a.amount) AS paid
    FROM receipt_subdetail a
    JOIN receipt_detail r ON r.receipt_id = a.tran_id
    WHERE r.payment_type <> 'A'
    GROUP BY ALL
)
SELECT tran_id, sr_id, line_id, open_balance, paid
FROM payer_lines
LEFT JOIN owed USING (tran_id, sr_id, line_id)
LEFT JOIN received USING (tran_id, sr_id, line_id)
