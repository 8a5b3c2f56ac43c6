-- The days of charges that each office has outstanding at the end of 2024.
-- Uses: charge_data
WITH sums AS (
    SELECT office_id, coalesce(sum(COLUMNS('^(pat|ins)_balance_due$')), 0) AS "\0",
           coalesce(sum(charges) FILTER (actual_date BETWEEN '2024-10-03' AND '2024-12-31'), 0) AS recent_charges,
           if(recent_charges > 0, recent_charges / 90, NULL) AS daily
    FROM charge_data
    GROUP BY office_id
)
SELECT * EXCLUDE (daily), pat_balance_due / daily AS patient_days, ins_balance_due / daily AS insurer_days,
       (pat_balance_due + ins_balance_due) / daily AS total_days
FROM sums
