-- Every receipt row with the first reason to hold it back.
SELECT receipt_id, created_date, amount, reason IS NULL AS accepted, reason
FROM (
    SELECT *, CASE
        WHEN receipt_id IS NULL THEN 'null_id'
        WHEN count(*) OVER (PARTITION BY receipt_id) > 1 THEN 'repeated_id'
        WHEN patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patient_master) THEN 'unknown_patient'
        WHEN receipt_id IN (
            SELECT tran_id FROM receipt_subdetail WHERE NOT regexp_full_match(trim(op_type, ' '), '[+-]?[0-9]+')
        ) THEN 'bad_op_type'
    END AS reason
    FROM receipt_detail
)
