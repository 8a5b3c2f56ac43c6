-- How many references of each declared relationship lead to no row of the parent model.
-- Uses: billing_lines, charge_data, receipt_data, patient_dimension
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'receipt_data' AS child, 'patient_id' AS column_name,
           'patient_dimension' AS parent, 'patient_id' AS parent_column,
           (SELECT count(patient_id) FROM receipt_data) AS checked,
           count(patient_id) AS failures, count(DISTINCT patient_id) AS missing_values
    FROM receipt_data ANTI JOIN patient_dimension USING (patient_id)
    UNION ALL
    SELECT 'billing_lines', 'patient_id', 'patient_dimension', 'patient_id',
           (SELECT count(patient_id) FROM billing_lines), count(patient_id), count(DISTINCT patient_id)
    FROM billing_lines ANTI JOIN patient_dimension USING (patient_id)
    UNION ALL
    SELECT 'receipt_data', 'patient_id', 'charge_data', 'patient_id',
           (SELECT count(patient_id) FROM receipt_data), count(patient_id), count(DISTINCT patient_id)
    FROM receipt_data ANTI JOIN charge_data USING (patient_id)
    UNION ALL
    SELECT 'receipt_subdetail', 'srv_tran_id', 'billing_lines', 'tran_id',
           (SELECT count(srv_tran_id) FROM receipt_subdetail), count(srv_tran_id), count(DISTINCT srv_tran_id)
    FROM receipt_subdetail ANTI JOIN billing_lines ON billing_lines.tran_id = srv_tran_id
)
