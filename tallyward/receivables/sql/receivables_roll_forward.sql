-- How each office's receivables got from one month's balance to the next.
-- Uses: bills, bill_movements
WITH months AS (
    SELECT office_id, date_trunc('month', coalesce(booked_on, service_from))::DATE AS month,
           sum(if(entry_type = 'charge', amount, 0)) AS charges,
           sum(if(entry_type = 'write_off', -amount, 0)) AS write_offs,
           sum(if(entry_type = 'payment', -amount, 0)) AS payments
    FROM bills JOIN bill_movements USING (tran_id)
    WHERE service_from IS NOT NULL AND amount <> 0
    GROUP BY ALL
)
SELECT office_id, month, opening_balance, charges, write_offs, payments,
       opening_balance + charges - write_offs - payments AS closing_balance
FROM months m, LATERAL (
    SELECT coalesce(sum(e.charges - e.write_offs - e.payments), 0) AS opening_balance
    FROM months e
    WHERE e.office_id IS NOT DISTINCT FROM m.office_id AND e.month < m.month
)
