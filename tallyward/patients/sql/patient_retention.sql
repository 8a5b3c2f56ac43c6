-- How many of each month's new patients come back in each later month.
WITH visits AS (
    SELECT patient_id, service_from,
           date_trunc('month', min(service_from) OVER (PARTITION BY patient_id))::DATE AS cohort_month
    FROM billing_header JOIN patient_master ON id = patient_id
    WHERE service_from IS NOT NULL AND adjustment_bill IS DISTINCT FROM 'Y'
),
sizes AS (
    SELECT cohort_month, count(DISTINCT patient_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, service_from)::INTEGER AS months_later, cohort_size,
       count(DISTINCT patient_id) AS active_patients, active_patients / cohort_size AS retention
FROM visits JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
