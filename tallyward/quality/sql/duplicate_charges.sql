-- The same procedure, patient and day on several bills.
-- Uses: bills, bill_lines
WITH services AS (
    SELECT tran_id, amount, patient_id, if(form_flag = 'U', service_date, service_from) AS day,
           if(form_flag = 'U', case_code, billing_id) AS code,
           min(tran_id) OVER (PARTITION BY patient_id, day, code) AS first_tran_id
    FROM bill_lines JOIN bills USING (tran_id)
    WHERE amount > 0 AND adjustment_bill IS DISTINCT FROM 'Y'
)
SELECT patient_id, day AS service_date, code AS billing_id, count(DISTINCT tran_id) AS bill_count,
       count(*) AS line_count, first_tran_id, sum(amount) FILTER (tran_id <> first_tran_id) AS excess_amount
FROM services
WHERE patient_id IS NOT NULL AND day IS NOT NULL AND code IS NOT NULL
GROUP BY patient_id, day, code, first_tran_id
HAVING bill_count > 1
