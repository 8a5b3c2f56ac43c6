-- One row for every required value that is missing.
WITH gaps AS (
    SELECT 'billing_header' AS table_name, tran_id AS row_id, NULL::BIGINT AS sr_id,
           MAP {'patient_id': patient_id IS NULL, 'service_from': service_from IS NULL,
                'total_amt': total_amt IS NULL} AS missing
    FROM billing_header
    UNION ALL
    SELECT 'billing_detail', tran_id, sr_id, MAP {'amount': amount IS NULL, 'billing_qty': billing_qty IS NULL}
    FROM billing_detail
    UNION ALL
    SELECT 'receipt_detail', receipt_id, NULL,
           MAP {'receipt_id': receipt_id IS NULL, 'receipt_date': receipt_date IS NULL, 'amount': amount IS NULL}
    FROM receipt_detail
    UNION ALL
    SELECT 'receipt_subdetail', tran_id, NULL, MAP {'srv_tran_id': srv_tran_id IS NULL, 'amount': amount IS NULL}
    FROM receipt_subdetail
)
SELECT table_name, entry.key AS column_name, row_id, sr_id
FROM (SELECT *, unnest(map_entries(missing)) AS entry FROM gaps)
WHERE entry.value
