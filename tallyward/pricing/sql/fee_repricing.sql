-- All past lines under the fees of 15 December 2024.
-- Uses: bill_lines, fee_lookup
WITH priced AS (
    SELECT l.fee_schedule_id, l.lookup_code, billing_qty::DECIMAL(20, 2) AS units, allowed_min AS old_fee,
           (SELECT min(approved_amt) FROM fee_schedule f
            WHERE f.fee_schedule_id = l.fee_schedule_id AND f.cpt_code = l.lookup_code
              AND from_date < DATE '2024-12-15' AND to_date > DATE '2024-12-15') AS new_fee
    FROM bill_lines l JOIN fee_lookup USING (tran_id, sr_id)
    WHERE billing_qty IS NOT NULL AND allowed_min IS NOT NULL
)
SELECT fee_schedule_id, lookup_code, count(*) AS line_count,
       sum(round(units * old_fee, 2)) AS old_allowed,
       sum(round(units * coalesce(new_fee, old_fee), 2)) AS new_allowed,
       new_allowed - old_allowed AS change
FROM priced
GROUP BY fee_schedule_id, lookup_code
