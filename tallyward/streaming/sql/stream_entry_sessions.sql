-- Each clerk's work sessions once everything has arrived.
-- Uses: bill_lines
WITH pauses AS (
    SELECT createdby_id, created_date, amount,
           epoch_us(created_date) - lag(epoch_us(created_date)) OVER (PARTITION BY createdby_id ORDER BY created_date)
               AS pause
    FROM bill_lines
    WHERE createdby_id IS NOT NULL AND created_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY createdby_id ORDER BY created_date) AS session
    FROM pauses
)
SELECT createdby_id, min(created_date) AS first_entry, max(created_date) AS last_entry, count(*) AS line_count,
       coalesce(sum(amount), 0) AS amount
FROM numbered
GROUP BY createdby_id, session
