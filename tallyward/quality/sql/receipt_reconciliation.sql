-- The receipts that are not what was applied plus what is unapplied.
WITH latest AS (
    SELECT DISTINCT ON (receipt_id) receipt_id, amount, unapply_amount
    FROM receipt_detail
    WHERE receipt_id IS NOT NULL
    ORDER BY receipt_id, created_date DESC NULLS LAST, amount DESC NULLS LAST, unapply_amount DESC NULLS LAST
),
used AS (
    SELECT tran_id AS receipt_id, sum(amount) AS spent FROM receipt_subdetail GROUP BY ALL
)
FROM (
    SELECT receipt_id, coalesce(amount, 0) AS received, coalesce(spent, 0) AS applied,
           coalesce(unapply_amount, 0) AS unapplied, received - applied - unapplied AS difference,
           CASE WHEN latest.receipt_id IS NULL THEN 'no_receipt'
                WHEN difference < 0 THEN 'overapplied'
                WHEN difference > 0 THEN 'unaccounted' END AS status
    FROM latest FULL JOIN used USING (receipt_id)
)
WHERE status IS NOT NULL
