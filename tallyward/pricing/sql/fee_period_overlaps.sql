-- The runs of days with several fees, found day by day, and the lines that fall in them.
-- Uses: bills, bill_lines
WITH covered AS (
    SELECT fee_schedule_id, cpt_code, from_date + unnest(range(1, to_date - from_date))::INTEGER AS day
    FROM (SELECT DISTINCT * FROM fee_schedule WHERE cpt_code IS NOT NULL)
),
contested AS (
    SELECT fee_schedule_id, cpt_code, day,
           day - row_number() OVER (PARTITION BY fee_schedule_id, cpt_code ORDER BY day)::INTEGER AS run
    FROM covered
    GROUP BY fee_schedule_id, cpt_code, day
    HAVING count(*) > 1
),
runs AS (
    SELECT fee_schedule_id, cpt_code, min(day) AS first_day, max(day) AS last_day
    FROM contested
    GROUP BY fee_schedule_id, cpt_code, run
)
SELECT r.*, count(l.tran_id) AS line_count, coalesce(sum(l.amount), 0) AS amount
FROM runs r
LEFT JOIN (FROM bill_lines JOIN bills USING (tran_id)) l
    ON l.fee_schedule_id = r.fee_schedule_id AND l.lookup_code = r.cpt_code
    AND coalesce(service_date, service_from) BETWEEN first_day AND last_day
GROUP BY ALL
