-- How long each plan takes to pay.
-- Uses: bills, payer_lines, dated_applications
WITH waits AS (
    SELECT insurance_id, (min(paid_on) - service_from)::INTEGER AS wait
    FROM payer_lines
    JOIN bills USING (tran_id)
    LEFT JOIN (FROM dated_applications WHERE amount > 0) USING (tran_id, sr_id, line_id)
    WHERE line_id <> -1 AND insurance_id IS NOT NULL AND service_from IS NOT NULL
    GROUP BY tran_id, sr_id, line_id, insurance_id, service_from
)
SELECT insurance_id, count(*) AS payer_lines, count(wait) AS paid_lines, avg(wait) AS mean_days,
       list(wait ORDER BY wait NULLS LAST)[(paid_lines + 1) // 2] AS median_days,
       list(wait ORDER BY wait NULLS LAST)[(9 * paid_lines + 9) // 10] AS p90_days
FROM waits
GROUP BY insurance_id
