-- Each office's 100 largest insurer debts over 90 days old at the end of 2024.
-- Uses: bills, open_claims
WITH debts AS (
    SELECT office_id, tran_id, insurance_id, (DATE '2024-12-31' - service_from)::INTEGER AS age_days,
           count(*) AS open_lines, sum(ins_balance) AS balance
    FROM open_claims JOIN bills USING (tran_id)
    WHERE office_id IS NOT NULL AND age_days > 90
    GROUP BY ALL
)
SELECT office_id,
       (row_number() OVER (
           PARTITION BY office_id ORDER BY balance DESC, age_days DESC, tran_id, insurance_id NULLS FIRST
       ))::INTEGER AS position,
       * EXCLUDE (office_id)
FROM debts
QUALIFY position <= 100
