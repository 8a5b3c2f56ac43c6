-- The size of each model.
-- Uses: billing_lines, receipt_lines, charge_data, receipt_data, final_bill
SELECT 'billing_lines' AS model, 'staging' AS layer, count(*) AS row_count, 36 AS column_count FROM billing_lines
UNION ALL SELECT 'receipt_lines', 'staging', count(*), 15 FROM receipt_lines
UNION ALL SELECT 'charge_data', 'staging', count(*), 50 FROM charge_data
UNION ALL SELECT 'receipt_data', 'staging', count(*), 50 FROM receipt_data
UNION ALL SELECT 'final_bill', 'marts', count(*), 50 FROM final_bill
