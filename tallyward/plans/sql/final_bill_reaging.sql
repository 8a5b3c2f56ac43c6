-- The mart of the end of 2024, aged to 14 February 2025.
-- Uses: final_bill
WITH aged AS (
    SELECT *, [if(age <= 30, total_balance_due, 0), if(age BETWEEN 31 AND 60, total_balance_due, 0),
               if(age BETWEEN 61 AND 90, total_balance_due, 0), if(age > 90, total_balance_due, 0)] AS buckets
    FROM (SELECT *, if(row_type = 'C', DATE '2025-02-14' - actual_date, NULL) AS age FROM final_bill)
)
SELECT * EXCLUDE (age, buckets)
         REPLACE (buckets[1] AS ar_30, buckets[2] AS ar_30_60, buckets[3] AS ar_60_90, buckets[4] AS ar_90),
       buckets IS DISTINCT FROM [aged.ar_30, aged.ar_30_60, aged.ar_60_90, aged.ar_90] AS reaged
FROM aged
