-- Each office's daily takings by payment method.
WITH days AS (
    SELECT receipt_date, coalesce(o.srno, 0) AS office_id, count(*) AS receipts,
           coalesce(sum(amount) FILTER (payment_type = 'C'), 0) AS cash,
           coalesce(sum(amount) FILTER (payment_type = 'D'), 0) AS card,
           coalesce(sum(amount) FILTER (payment_type = 'E'), 0) AS transfer,
           coalesce(sum(amount) FILTER (payment_type = 'K'), 0) AS cheque,
           coalesce(sum(amount) FILTER (payment_type = 'A'), 0) AS adjustments,
           coalesce(sum(amount) FILTER (payment_type IN ('C', 'D', 'E', 'K', 'A') IS NOT TRUE), 0) AS other,
           coalesce(sum(refund_amount) FILTER (payment_type IS DISTINCT FROM 'A'), 0) AS refunds,
           cash + card + transfer + cheque + other - refunds AS net_cash
    FROM receipt_detail r
    LEFT JOIN party_master o ON o.kind = 'office' AND o.srno = r.office_id
    WHERE receipt_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, sum(net_cash) OVER (PARTITION BY office_id, last_day(receipt_date) ORDER BY receipt_date) AS month_to_date
FROM days
