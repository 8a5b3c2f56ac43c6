-- Patients' unapplied money against their open bills, oldest to oldest.
-- Uses: bills, open_items, current_receipts
WITH credits AS (
    SELECT patient_id, receipt_id, coalesce(unapply_amount, 0)::DECIMAL(28, 2) - coalesce(refund_amount, 0) AS worth,
           sum(worth) OVER (PARTITION BY patient_id ORDER BY receipt_date NULLS LAST, receipt_id) AS reach
    FROM current_receipts
    WHERE paid_by = 'P' AND payment_type <> 'A' AND worth > 0
),
debts AS (
    SELECT patient_id, tran_id, sum(open_amount) AS worth,
           sum(worth) OVER (PARTITION BY patient_id ORDER BY service_from NULLS LAST, tran_id) AS reach
    FROM open_items JOIN bills USING (tran_id)
    WHERE line_id = -1
    GROUP BY patient_id, tran_id, service_from
)
SELECT patient_id, receipt_id, tran_id,
       least(c.reach, d.reach) - greatest(c.reach - c.worth, d.reach - d.worth) AS allocated
FROM credits c JOIN debts d USING (patient_id)
WHERE allocated > 0
