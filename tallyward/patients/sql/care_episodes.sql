-- Each patient's bills in episodes that a pause of over 30 days ends.
-- Uses: bills, bill_lines
WITH pauses AS (
    SELECT *, service_from - lag(service_from) OVER (PARTITION BY patient_id ORDER BY service_from) AS pause
    FROM bills
    LEFT JOIN (SELECT tran_id, sum(amount) AS billed FROM bill_lines GROUP BY ALL) USING (tran_id)
    WHERE patient_id IS NOT NULL AND service_from IS NOT NULL
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 30) OVER (PARTITION BY patient_id ORDER BY service_from) AS episode_no
    FROM pauses
)
SELECT patient_id, episode_no, min(service_from) AS first_day, max(service_from) AS last_day, count(*) AS bills,
       count(DISTINCT ref_id) AS visits, coalesce(sum(billed), 0) AS amount
FROM numbered
GROUP BY ALL
