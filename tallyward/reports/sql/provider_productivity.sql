-- Each performing provider's monthly output.
-- Uses: charge_data
WITH sums AS (
    SELECT date_trunc('month', actual_date)::DATE AS month, office_id, perf_doctor_id, performing_provider,
           sum(patient_visit_count)::BIGINT AS patient_visit_count,
           coalesce(sum(COLUMNS('^(cpt_count|charges|total_net_revenue)$')), 0) AS "\0"
    FROM charge_data
    WHERE actual_date IS NOT NULL AND office_id IS NOT NULL AND perf_doctor_id IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, rank() OVER (PARTITION BY s.office_id, s.month ORDER BY s.charges DESC) AS office_rank,
       p.charges AS prior_charges
FROM sums s
LEFT JOIN sums p
    ON p.office_id = s.office_id AND p.perf_doctor_id = s.perf_doctor_id AND p.month = s.month - INTERVAL 1 MONTH
