-- Per bill its charge, its write-off and each dated receipt's payment, signed.
-- Uses: bill_lines, payer_lines, dated_applications
SELECT tran_id, 'charge' AS entry_type, NULL::BIGINT AS receipt_id, NULL::DATE AS booked_on, sum(amount) AS amount
FROM bill_lines GROUP BY ALL
UNION ALL
SELECT tran_id, 'write_off', NULL, NULL, -sum(adjusted_amt) FROM payer_lines GROUP BY ALL
UNION ALL
SELECT tran_id, 'payment', receipt_id, booked_on, -sum(amount)
FROM dated_applications WHERE booked_on IS NOT NULL GROUP BY ALL
