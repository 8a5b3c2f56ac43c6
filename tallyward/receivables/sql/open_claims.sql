-- The lines that an insurer still has to pay, with the first payer line of the responsible policy.
-- Uses: bill_lines, payer_lines
SELECT DISTINCT ON (tran_id, sr_id) tran_id, sr_id, line_id, insurance_id, ins_balance
FROM bill_lines JOIN payer_lines USING (tran_id, sr_id)
WHERE is_pending = 1 AND ins_balance > 0 AND line_id <> -1 AND ins_srid = resp_party_id
ORDER BY tran_id, sr_id, line_id
