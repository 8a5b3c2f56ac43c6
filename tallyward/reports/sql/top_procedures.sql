-- The ten procedures with the highest charges per office and year.
-- Uses: charge_data
WITH sums AS (
    SELECT office_id, year(actual_date)::INTEGER AS year, billing_id,
           coalesce(sum(COLUMNS('^(cpt_count|charges|total_net_revenue)$')), 0) AS "\0"
    FROM charge_data
    WHERE office_id IS NOT NULL AND actual_date IS NOT NULL AND billing_id IS NOT NULL
    GROUP BY ALL
)
SELECT office_id, year,
       (row_number() OVER (PARTITION BY office_id, year ORDER BY charges DESC, billing_id))::INTEGER AS position,
       billing_id, cpt_count, charges, total_net_revenue,
       charges / nullif(sum(charges) OVER (PARTITION BY office_id, year), 0) AS charge_share
FROM sums
QUALIFY position <= 10
