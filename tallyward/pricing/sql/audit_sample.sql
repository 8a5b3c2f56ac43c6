-- The lines that hold one of the points 1234.56, 6234.56, 11234.56, ... of the running total.
-- Uses: bill_lines
WITH population AS (
    SELECT tran_id, sr_id, amount, sum(amount) OVER (ORDER BY tran_id, sr_id) AS running_total
    FROM bill_lines
    WHERE amount > 0
)
SELECT *, (((running_total - 1234.56 + 5000) * 100)::HUGEINT // 500000
           - ((running_total - amount - 1234.56 + 5000) * 100)::HUGEINT // 500000)::BIGINT AS hits
FROM population
WHERE hits > 0
