-- The aging items that are not fully settled.
SELECT tran_id, sr_id, line_id, amount::DECIMAL(28, 2) - amt_adjusted AS open_amount
FROM billing_aging
WHERE amount > amt_adjusted
