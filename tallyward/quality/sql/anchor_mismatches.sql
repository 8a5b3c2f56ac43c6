-- The bill lines whose stored first payers disagree with their payer lines.
-- Uses: bill_lines, payer_lines
WITH payers AS (
    SELECT tran_id, sr_id, list(line_id) AS line_ids, min(line_id) AS actual_min,
           coalesce(min(nullif(line_id, -1)), 0) AS actual_ins_min
    FROM payer_lines
    GROUP BY ALL
)
SELECT tran_id, sr_id, min_line_id, ins_min_line_id, actual_min, actual_ins_min, amount,
       list_contains(line_ids, if(ins_min_line_id <> 0, ins_min_line_id, min_line_id)) IS NOT TRUE AS anchor_missing
FROM bill_lines JOIN payers USING (tran_id, sr_id)
WHERE min_line_id IS DISTINCT FROM actual_min OR coalesce(ins_min_line_id, 0) <> actual_ins_min
