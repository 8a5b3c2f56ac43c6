-- New patients and visits per office, month and plan.
-- Uses: item_measures
SELECT office_id, date_trunc('month', service_date)::DATE AS month, insurance_id,
       sum(patient_count)::BIGINT AS patient_count, sum(patient_visit_count)::BIGINT AS patient_visit_count
FROM item_measures
GROUP BY ALL
