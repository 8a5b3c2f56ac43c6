-- The foreign keys that lead nowhere.
SELECT relation, key[1] AS parent_id, key[2] AS sr_id, key[3]::INTEGER AS line_id, count(*) AS child_rows
FROM (
    SELECT 'bill_patient' AS relation, [patient_id] AS key
    FROM billing_header ANTI JOIN patient_master ON id = patient_id
    UNION ALL
    SELECT 'line_bill', [tran_id] FROM billing_detail ANTI JOIN billing_header USING (tran_id)
    UNION ALL
    SELECT 'payer_line', [tran_id, sr_id] FROM billing_subdetail ANTI JOIN billing_detail USING (tran_id, sr_id)
    UNION ALL
    SELECT 'payer_plan', [insurance_id]
    FROM billing_subdetail ANTI JOIN party_master ON kind = 'plan' AND srno = insurance_id
    UNION ALL
    SELECT 'aging_payer', [tran_id, sr_id, line_id]
    FROM billing_aging ANTI JOIN billing_subdetail USING (tran_id, sr_id, line_id)
    UNION ALL
    SELECT 'receipt_patient', [patient_id] FROM receipt_detail ANTI JOIN patient_master ON id = patient_id
    UNION ALL
    SELECT 'application_receipt', [tran_id] FROM receipt_subdetail ANTI JOIN receipt_detail ON receipt_id = tran_id
    UNION ALL
    SELECT 'application_payer', [srv_tran_id, srv_sr_id, a.line_id]
    FROM receipt_subdetail a
    ANTI JOIN billing_subdetail p ON p.tran_id = srv_tran_id AND p.sr_id = srv_sr_id AND p.line_id = a.line_id
)
WHERE list_count(key) = len(key)
GROUP BY ALL
