-- The mart per office and month, with subtotals.
-- Uses: final_bill
WITH sums AS (
    SELECT (grouping(office_id) + grouping(month))::INTEGER AS level, office_id, month,
           coalesce(sum(COLUMNS('^patient_.*count$')), 0)::BIGINT AS "\0",
           coalesce(sum(COLUMNS('^(charges|gross_revenue|refund)$')), 0) AS "\0",
           coalesce(sum(COLUMNS('^total_(write_off|net_revenue)$')), 0) AS "\0",
           coalesce(sum(total_balance_due), 0) AS total_balance_due
    FROM (SELECT *, date_trunc('month', actual_date)::DATE AS month FROM final_bill)
    GROUP BY ROLLUP (office_id, month)
)
SELECT *, total_net_revenue / nullif(charges, 0) AS gross_collection_rate,
       total_net_revenue / nullif(charges - total_write_off, 0) AS net_collection_rate
FROM sums
