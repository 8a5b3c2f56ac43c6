-- Every line and payer behind the charge model, with its labels.
-- Uses: labelled_items
SELECT tran_id, sr_id, line_id, labels.* FROM labelled_items
