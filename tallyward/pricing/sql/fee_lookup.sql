-- The fee in force for each bill line, or why there is none.
-- Uses: bills, bill_lines
WITH lines AS (
    SELECT tran_id, sr_id, fee_schedule_id, lookup_code, coalesce(service_date, service_from) AS lookup_date
    FROM bill_lines JOIN bills USING (tran_id)
),
candidates AS (
    SELECT l.*, f.cpt_code, f.approved_amt,
           lookup_date > from_date AND lookup_date < to_date AS matches,
           lookup_date = from_date OR lookup_date = to_date AS touches
    FROM lines l
    LEFT JOIN (SELECT DISTINCT * FROM fee_schedule) f
        ON f.fee_schedule_id = l.fee_schedule_id AND f.cpt_code = l.lookup_code
)
SELECT tran_id, sr_id, lookup_code, lookup_date, count(*) FILTER (matches) AS fee_matches,
       min(approved_amt) FILTER (matches) AS allowed_min, max(approved_amt) FILTER (matches) AS allowed_max,
       CASE WHEN fee_matches = 1 THEN 'matched'
            WHEN fee_matches > 1 THEN 'ambiguous'
            WHEN count(cpt_code) = 0 THEN 'no_fee'
            WHEN lookup_date IS NULL THEN 'no_date'
            WHEN bool_or(touches) THEN 'boundary'
            ELSE 'outside' END AS outcome
FROM candidates
GROUP BY tran_id, sr_id, lookup_code, lookup_date
