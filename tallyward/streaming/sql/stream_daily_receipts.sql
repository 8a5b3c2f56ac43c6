-- The daily receipt totals once everything has arrived.
-- Uses: labelled_receipts
SELECT receipt_date, coalesce(o.srno, 0) AS office_id, r.carrier_id, insurance_carrier, count(*) AS receipts,
       sum(gross_revenue) AS gross_revenue, sum(refund) AS refund
FROM labelled_receipts r
LEFT JOIN party_master o ON o.kind = 'office' AND o.srno = r.office_id
GROUP BY ALL
