-- The bills whose stored total is not the sum of their lines.
-- Uses: bills, bill_lines
FROM (
    SELECT tran_id, coalesce(total_amt, 0)::DECIMAL(28, 2) AS header_total, coalesce(lines, 0) AS line_count,
           coalesce(billed, 0) AS line_total, header_total - line_total AS difference,
           CASE WHEN b.tran_id IS NULL THEN 'no_header'
                WHEN line_count = 0 THEN 'no_lines'
                WHEN difference <> 0 THEN 'differs' END AS status
    FROM bills b
    FULL JOIN (SELECT tran_id, count(*) AS lines, sum(amount) AS billed FROM bill_lines GROUP BY ALL) USING (tran_id)
)
WHERE status IS NOT NULL
