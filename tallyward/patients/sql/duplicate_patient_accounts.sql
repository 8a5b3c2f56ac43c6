-- The person of each account: the least account that a chain of equal numbers or names reaches.
WITH RECURSIVE tidy AS (
    SELECT id, nullif(lower(trim(COLUMNS('^(patient_no|lastname|firstname)$'), ' ')), '') AS "\0" FROM patient_master
),
links(one, other) AS (
    SELECT a.id, b.id FROM tidy a JOIN tidy b USING (patient_no)
    UNION
    SELECT a.id, b.id FROM tidy a JOIN tidy b USING (lastname, firstname)
),
reached(patient_id, account) AS (
    SELECT id, id FROM tidy
    UNION
    SELECT patient_id, other FROM reached JOIN links ON one = account
)
SELECT patient_id, min(account) AS person_id, count(*) AS accounts FROM reached GROUP BY ALL
