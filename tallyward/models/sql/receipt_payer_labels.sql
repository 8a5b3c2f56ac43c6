-- The plan and carrier of each receipt row.
-- Uses: labelled_receipts
SELECT receipt_id, amount, carrier_id, insurance_carrier, plan_id, insurance_plan FROM labelled_receipts
