-- The lines entered per office and sliding week once everything has arrived.
-- Uses: bills, bill_lines
SELECT window_start, office_id, count(*) AS line_count, coalesce(sum(amount), 0) AS amount
FROM (
    SELECT make_timestamp(epoch_us(l.created_date))::DATE - unnest(range(7))::INTEGER AS window_start, office_id, amount
    FROM bill_lines l JOIN bills USING (tran_id)
    WHERE l.created_date IS NOT NULL
)
GROUP BY ALL
