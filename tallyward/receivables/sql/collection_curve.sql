-- How much of each month's charges had come in so many months later, up to the end of 2024.
-- Uses: bills, bill_lines, dated_applications
WITH members AS (
    SELECT tran_id, date_trunc('month', service_from)::DATE AS service_month FROM bills WHERE year(service_from) <= 2024
),
cohorts AS (
    SELECT service_month, unnest(range(date_diff('month', service_month, DATE '2025-01-01')))::INTEGER AS lag_months,
           coalesce(sum(amount), 0) AS billed
    FROM members LEFT JOIN bill_lines USING (tran_id)
    GROUP BY service_month
),
payments AS (
    SELECT service_month, greatest(date_diff('month', service_month, paid_on), 0) AS lag_months, sum(amount) AS paid
    FROM members JOIN dated_applications USING (tran_id)
    WHERE year(paid_on) <= 2024
    GROUP BY ALL
)
SELECT c.*, coalesce(paid, 0) AS collected,
       sum(collected) OVER (PARTITION BY service_month ORDER BY lag_months) AS cumulative,
       if(billed > 0, cumulative / billed, NULL) AS collected_share
FROM cohorts c LEFT JOIN payments USING (service_month, lag_months)
