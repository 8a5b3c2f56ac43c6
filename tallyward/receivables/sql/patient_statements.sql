-- Every patient who owes money.
-- Uses: bills, bill_lines, open_items
WITH owing AS (
    SELECT patient_id, lastname || ', ' || firstname AS patient, sum(open_amount) AS balance_due,
           count(DISTINCT tran_id) AS open_bills, min(service_from) AS oldest_service
    FROM open_items
    JOIN bill_lines USING (tran_id, sr_id)
    JOIN bills USING (tran_id)
    JOIN patient_master ON id = patient_id
    WHERE line_id = -1 AND is_pending = 1 AND pat_balance > 0
    GROUP BY ALL
)
SELECT *, (SELECT max(receipt_date) FROM receipt_detail r
           WHERE r.patient_id = o.patient_id AND paid_by = 'P' AND amount > 0 AND payment_type <> 'A') AS last_payment
FROM owing o
