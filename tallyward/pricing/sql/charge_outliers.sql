-- Lines priced over three times above or below the median of their procedure.
-- Uses: bill_lines
WITH lines AS (
    SELECT tran_id, sr_id, lookup_code, billing_amt FROM bill_lines WHERE billing_amt > 0
),
usual AS (
    SELECT lookup_code, list_sort(list(billing_amt))[(count(*) + 1) // 2] AS median_price, count(*) AS code_lines
    FROM lines
    GROUP BY lookup_code
)
SELECT *, CASE WHEN billing_amt > 3 * median_price::DECIMAL(28, 2) THEN 'high'
               WHEN 3 * billing_amt::DECIMAL(28, 2) < median_price THEN 'low' END AS direction
FROM lines JOIN usual USING (lookup_code)
WHERE code_lines >= 5 AND direction IS NOT NULL
