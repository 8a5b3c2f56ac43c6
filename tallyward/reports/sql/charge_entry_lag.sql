-- How late each clerk enters bills, per month.
-- Uses: bills
WITH entries AS (
    SELECT createdby_id, make_timestamp(epoch_us(created_date))::DATE AS day, (day - service_from)::INTEGER AS delay
    FROM bills
    WHERE delay IS NOT NULL
)
SELECT createdby_id, date_trunc('month', day)::DATE AS month, e.name || e.firstname AS bill_created_by,
       count(*) AS bills, count(*) FILTER (delay > 10) AS late_bills, count(*) FILTER (delay < 0) AS early_bills,
       avg(delay) AS mean_lag, max(delay) AS max_lag
FROM entries
LEFT JOIN party_master e ON e.kind = 'employee' AND e.srno = createdby_id
GROUP BY ALL
