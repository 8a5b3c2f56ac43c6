-- The aged receivables of each office at every month end of 2023 and 2024.
-- Uses: bills, bill_movements
WITH month_ends AS (
    SELECT last_day(DATE '2023-01-01' + to_months(n::INTEGER)) AS month_end FROM range(24) months(n)
),
balances AS (
    SELECT month_end, office_id, tran_id, month_end - service_from AS age, sum(amount) AS owed
    FROM bills
    JOIN bill_movements USING (tran_id)
    JOIN month_ends ON month_end >= greatest(service_from, booked_on)
    WHERE service_from IS NOT NULL
    GROUP BY ALL
)
SELECT month_end, office_id, count(*) AS open_bills, sum(owed) AS balance,
       sum(if(age <= 30, owed, 0)) AS ar_30, sum(if(age BETWEEN 31 AND 60, owed, 0)) AS ar_30_60,
       sum(if(age BETWEEN 61 AND 90, owed, 0)) AS ar_60_90, sum(if(age > 90, owed, 0)) AS ar_90
FROM balances
WHERE owed > 0
GROUP BY ALL
