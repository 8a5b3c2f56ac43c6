-- Each plan's payment rate, and its factor after 20 alternating updates of plan and procedure factors.
-- Uses: bill_lines, payer_lines
WITH RECURSIVE claims AS (
    SELECT insurance_id, lookup_code, amount, total_ins_paid AS paid
    FROM bill_lines JOIN payer_lines USING (tran_id, sr_id)
    WHERE is_pending = 0 AND amount > 0 AND total_ins_paid >= 0 AND lookup_code IS NOT NULL
      AND line_id = 1 AND insurance_id IS NOT NULL
),
fitted AS (
    SELECT *, 0 AS updates, 0::DOUBLE AS plan_factor, 1::DOUBLE AS code_factor FROM claims
    UNION ALL
    SELECT * REPLACE (coalesce(sum(paid) OVER code / nullif(sum(amount * plan_factor) OVER code, 0), 0) AS code_factor)
    FROM (
        SELECT * REPLACE (
            updates + 1 AS updates,
            coalesce(sum(paid) OVER plan / nullif(sum(amount * code_factor) OVER plan, 0), 0) AS plan_factor
        )
        FROM fitted
        WHERE updates < 20
        WINDOW plan AS (PARTITION BY insurance_id)
    )
    WINDOW code AS (PARTITION BY lookup_code)
)
SELECT insurance_id, count(*) AS line_count, sum(paid) / sum(amount) AS raw_rate, max(plan_factor) AS adjusted_rate
FROM fitted
WHERE updates = 20
GROUP BY insurance_id
