-- The landed receipts once everything has arrived.
SELECT DISTINCT * FROM receipt_detail WHERE receipt_id IS NOT NULL
