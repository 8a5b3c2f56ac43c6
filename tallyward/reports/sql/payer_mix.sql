-- Each carrier's monthly share of charges and receipts.
-- Uses: final_bill
WITH sums AS (
    SELECT date_trunc('month', actual_date)::DATE AS month, carrier_id, insurance_carrier,
           coalesce(sum(COLUMNS('^(charges|allowed_amount|gross_revenue)$')), 0) AS "\0"
    FROM final_bill
    WHERE actual_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, charges / nullif(sum(charges) OVER (PARTITION BY month), 0) AS charge_share,
       gross_revenue / nullif(sum(gross_revenue) OVER (PARTITION BY month), 0) AS receipt_share
FROM sums
