-- The pending lines whose patient balance is not the sum of the patient's open aging items.
-- Uses: bill_lines, open_items
SELECT tran_id, sr_id, pat_balance, count(open_amount) AS open_items, coalesce(sum(open_amount), 0) AS aged_balance,
       pat_balance - aged_balance AS difference
FROM bill_lines
LEFT JOIN (FROM open_items WHERE line_id = -1) USING (tran_id, sr_id)
WHERE is_pending = 1 AND pat_balance > 0
GROUP BY tran_id, sr_id, pat_balance
HAVING difference <> 0
