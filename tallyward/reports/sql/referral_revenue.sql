-- Revenue by referrer and patient type, with all subtotals.
-- Uses: charge_data
WITH sums AS (
    SELECT ['both', 'referrer', 'type', 'all'][grouping(ref_party_id, patient_type) + 1] AS level,
           ref_party_id, patient_type, count(DISTINCT patient_id) AS patients,
           coalesce(sum(COLUMNS('^(charges|total_write_off|total_net_revenue)$')), 0) AS "\0"
    FROM charge_data
    GROUP BY CUBE (ref_party_id, patient_type)
)
SELECT *, total_net_revenue / nullif(patients, 0) AS revenue_per_patient FROM sums
