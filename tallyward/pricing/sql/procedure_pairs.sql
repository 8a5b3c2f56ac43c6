-- Procedures that share at least three bills, with their lift.
-- Uses: bill_lines
WITH baskets AS (
    SELECT tran_id, code, count(*) OVER (PARTITION BY code) AS bills
    FROM bill_lines JOIN code_master ON kind = 'procedure' AND code = lookup_code
    GROUP BY tran_id, code
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS pair_bills, a.bills AS bills_a, b.bills AS bills_b,
       pair_bills::DOUBLE * (SELECT count(DISTINCT tran_id) FROM baskets) / (a.bills * b.bills) AS lift
FROM baskets a JOIN baskets b ON a.tran_id = b.tran_id AND a.code < b.code
GROUP BY a.code, b.code, a.bills, b.bills
HAVING pair_bills >= 3
