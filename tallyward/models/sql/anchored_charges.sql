-- Quantity, charge and allowed amount per bill and payer.
-- Uses: item_measures
SELECT tran_id, line_id, sum(COLUMNS(['cpt_count', 'charges', 'adjustment_plus', 'allowed_amount']))
FROM item_measures
GROUP BY ALL
