-- The keys that come more than once, with the number of different rows under each.
FROM (
    SELECT 'billing_header' AS table_name, tran_id AS row_id, NULL::BIGINT AS sr_id, NULL::INTEGER AS line_id,
           count(*) AS row_count, count(DISTINCT t) AS version_count
    FROM billing_header t GROUP BY ALL
    UNION ALL
    SELECT 'billing_detail', tran_id, sr_id, NULL, count(*), count(DISTINCT t) FROM billing_detail t GROUP BY ALL
    UNION ALL
    SELECT 'case_bill_detail', tran_id, sr_id, NULL, count(*), count(DISTINCT t) FROM case_bill_detail t GROUP BY ALL
    UNION ALL
    SELECT 'billing_subdetail', tran_id, sr_id, line_id, count(*), count(DISTINCT t)
    FROM billing_subdetail t GROUP BY ALL
    UNION ALL
    SELECT 'receipt_detail', receipt_id, NULL, NULL, count(*), count(DISTINCT t) FROM receipt_detail t GROUP BY ALL
)
WHERE row_id IS NOT NULL AND row_count > 1
