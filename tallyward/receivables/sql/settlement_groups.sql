-- The groups of bills that shared receipts tie together, found by passing on the least bill until nothing changes.
WITH RECURSIVE links AS (
    SELECT srv_tran_id AS bill_id, tran_id AS receipt_id, sum(amount) AS amount,
           min(srv_tran_id) OVER (PARTITION BY tran_id) AS hub
    FROM receipt_subdetail
    WHERE srv_tran_id IS NOT NULL
    GROUP BY srv_tran_id, tran_id
),
edges(bill_id, neighbour) AS (
    SELECT bill_id, hub FROM links UNION SELECT hub, bill_id FROM links
),
reached(bill_id, group_id) USING KEY (bill_id) AS (
    SELECT DISTINCT bill_id, bill_id FROM links
    UNION ALL
    SELECT neighbour, min(changed.group_id)
    FROM reached changed
    JOIN edges USING (bill_id)
    JOIN recurring.reached known ON known.bill_id = neighbour
    WHERE changed.group_id < known.group_id
    GROUP BY neighbour
)
FROM reached
JOIN (
    SELECT group_id, count(DISTINCT bill_id) AS group_bills, count(DISTINCT receipt_id) AS group_receipts,
           coalesce(sum(amount), 0) AS group_amount
    FROM links JOIN reached USING (bill_id)
    GROUP BY ALL
) USING (group_id)
