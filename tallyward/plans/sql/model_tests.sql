-- The outcome of each declared data test.
-- Uses: billing_lines, receipt_lines, charge_data, receipt_data
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'billing_lines' AS model, 'tran_id' AS column_name, 'not_null' AS test, count(*) AS failures
    FROM billing_lines WHERE tran_id IS NULL
    UNION ALL
    SELECT 'receipt_lines', 'receipt_id', 'not_null', count(*) FROM receipt_lines WHERE receipt_id IS NULL
    UNION ALL
    SELECT 'receipt_lines', 'receipt_id', 'unique', count(*)
    FROM (SELECT receipt_id FROM receipt_lines GROUP BY ALL HAVING count(receipt_id) > 1)
    UNION ALL
    SELECT 'charge_data', 'row_type', 'accepted_values', count(DISTINCT row_type) FROM charge_data WHERE row_type <> 'C'
    UNION ALL
    SELECT 'receipt_data', 'patient_id', 'relationships', count(patient_id)
    FROM receipt_data ANTI JOIN patient_master ON id = patient_id
)
