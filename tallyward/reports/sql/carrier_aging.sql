-- Aged receivables by carrier and plan at the end of 2024.
-- Uses: charge_data
WITH sums AS (
    SELECT carrier_id, insurance_carrier, plan_id, insurance_plan, coalesce(sum(COLUMNS('^ar_.*')), 0) AS "\0",
           coalesce(sum(total_balance_due) FILTER (actual_date IS NULL), 0) AS undated,
           sum(c.total_balance_due) AS total_balance_due,
           count(DISTINCT bill_no) FILTER (c.total_balance_due > 0) AS open_bills
    FROM charge_data c
    GROUP BY ALL
)
SELECT *, ar_90 / total_balance_due AS over_90_share FROM sums WHERE total_balance_due > 0
