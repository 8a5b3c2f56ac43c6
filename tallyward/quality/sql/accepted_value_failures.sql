-- The flag values that the models do not know.
SELECT table_name, column_name, value, count(*) AS row_count
FROM (
    SELECT 'billing_header' AS table_name, 'adjustment_bill' AS column_name, adjustment_bill AS value,
           ['Y', 'N'] AS accepted
    FROM billing_header
    UNION ALL SELECT 'billing_detail', 'form_flag', form_flag, ['H', 'U'] FROM billing_detail
    UNION ALL SELECT 'billing_detail', 'resp_party_type', resp_party_type, ['CI', 'PI', 'P'] FROM billing_detail
    UNION ALL SELECT 'billing_subdetail', 'ins_category', ins_category, ['I', 'P'] FROM billing_subdetail
    UNION ALL SELECT 'receipt_detail', 'paid_by', paid_by, ['I', 'P'] FROM receipt_detail
    UNION ALL SELECT 'receipt_detail', 'ins_type', ins_type, ['A', 'C', 'P'] FROM receipt_detail
    UNION ALL SELECT 'receipt_detail', 'payment_type', payment_type, ['A', 'C', 'D', 'E', 'K'] FROM receipt_detail
    UNION ALL SELECT 'receipt_subdetail', 'op_type', op_type, ['0', '1', '2'] FROM receipt_subdetail
)
WHERE NOT list_contains(accepted, value)
GROUP BY ALL
