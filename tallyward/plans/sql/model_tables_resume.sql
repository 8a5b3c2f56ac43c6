-- The size of each stored model, and the attempt that completes it if the first stores only the line models.
-- Uses: model_run
SELECT model, if(model IN ('billing_lines', 'receipt_lines'), 1, 2) AS attempt, row_count FROM model_run
