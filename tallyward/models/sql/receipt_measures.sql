-- The measures of each receipt row.
-- Uses: labelled_receipts
SELECT receipt_id, gross_revenue, refund, over_paid, rmp, adjustment_negative FROM labelled_receipts
