-- The bill lines that never reach the mart.
-- Uses: bills, bill_lines
SELECT l.tran_id, sr_id, lookup_code, amount,
       CASE WHEN b.tran_id IS NULL THEN 'no_header'
            WHEN lookup_code IS NULL THEN 'no_code'
            WHEN k.code IS NULL THEN 'unknown_code'
            WHEN p.id IS NULL THEN 'unknown_patient' END AS reason
FROM bill_lines l
LEFT JOIN bills b ON b.tran_id = l.tran_id
LEFT JOIN code_master k ON k.kind = 'procedure' AND k.code = lookup_code
LEFT JOIN patient_master p ON p.id = b.patient_id
WHERE reason IS NOT NULL
