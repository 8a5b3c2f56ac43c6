-- The bill lines whose running totals differ from their applications and payer lines.
-- Uses: bill_lines, payer_lines
WITH paid AS (
    SELECT srv_tran_id AS tran_id, srv_sr_id AS sr_id,
           sum(amount) FILTER (line_id <> -1) AS insurer, sum(amount) FILTER (line_id = -1) AS patient
    FROM receipt_subdetail
    GROUP BY ALL
),
waived AS (
    SELECT tran_id, sr_id,
           sum(adjusted_amt) FILTER (line_id <> -1) AS insurer, sum(adjusted_amt) FILTER (line_id = -1) AS patient
    FROM payer_lines
    GROUP BY ALL
)
SELECT tran_id, sr_id,
       coalesce(total_ins_paid, 0) - coalesce(paid.insurer, 0) AS ins_paid_diff,
       coalesce(total_patient_paid, 0) - coalesce(paid.patient, 0) AS patient_paid_diff,
       coalesce(total_ins_writeoff, 0) - coalesce(waived.insurer, 0) AS ins_writeoff_diff,
       coalesce(total_patient_writeoff, 0) - coalesce(waived.patient, 0) AS patient_writeoff_diff
FROM bill_lines
LEFT JOIN paid USING (tran_id, sr_id)
LEFT JOIN waived USING (tran_id, sr_id)
WHERE ins_paid_diff <> 0 OR patient_paid_diff <> 0 OR ins_writeoff_diff <> 0 OR patient_writeoff_diff <> 0
