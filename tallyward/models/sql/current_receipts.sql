-- The winning version of each receipt.
SELECT *
FROM receipt_detail
WHERE receipt_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY receipt_id
    ORDER BY created_date DESC NULLS LAST, receipt_date DESC NULLS LAST, office_id DESC NULLS LAST,
             doctor_id DESC NULLS LAST, paid_by DESC NULLS LAST, ins_type DESC NULLS LAST,
             insurance_carrier_id DESC NULLS LAST, insurance_id DESC NULLS LAST, patient_id DESC NULLS LAST,
             payment_type DESC NULLS LAST, amount DESC NULLS LAST, refund_amount DESC NULLS LAST,
             unapply_amount DESC NULLS LAST, note DESC NULLS LAST
)
