-- The patients whose overpayments exceed what they owe.
-- Uses: bills, bill_lines
SELECT patient_id, patient_no, count(*) FILTER (pat_open_credit > 0) AS credit_lines,
       sum(greatest(pat_open_credit, 0)) AS open_credit,
       sum(if(is_pending = 1, greatest(pat_balance, 0), 0)) AS owed, open_credit - owed AS refund_due
FROM bill_lines
JOIN bills USING (tran_id)
JOIN patient_master ON id = patient_id
GROUP BY patient_id, patient_no
HAVING refund_due > 0
