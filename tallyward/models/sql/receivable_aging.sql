-- What is owed per bill and service day, aged to the end of 2024.
-- Uses: payer_rows
WITH items AS (
    SELECT tran_id, if(form_flag = 'U', service_date, service_from) AS actual_date, open_balance, ins_balance,
           is_pending = 1 AND line_id = -1 AND pat_balance > 0 AS patient_owes,
           is_pending = 1 AND line_id <> -1 AND ins_balance > 0
               AND ins_srid = resp_party_id AND payer_class = resp_party_type AS insurer_owes
    FROM billing_detail
    JOIN billing_header USING (tran_id)
    LEFT JOIN payer_rows USING (tran_id, sr_id)
),
sums AS (
    SELECT tran_id, actual_date, DATE '2024-12-31' - actual_date AS age,
           sum(if(patient_owes, open_balance, 0)) AS pat_balance_due,
           sum(if(insurer_owes, ins_balance, 0)) AS ins_balance_due
    FROM items
    GROUP BY ALL
)
SELECT * EXCLUDE (age), pat_balance_due + ins_balance_due AS total_balance_due,
       if(age <= 30, total_balance_due, 0) AS ar_30,
       if(age BETWEEN 31 AND 60, total_balance_due, 0) AS ar_30_60,
       if(age BETWEEN 61 AND 90, total_balance_due, 0) AS ar_60_90,
       if(age > 90, total_balance_due, 0) AS ar_90
FROM sums
