-- Which models a build passes, fails or skips.
-- Uses: model_run, model_tests
WITH upstream(model, needs) AS (
    VALUES ('charge_data', ['billing_lines']),
           ('receipt_data', ['receipt_lines']),
           ('final_bill', ['billing_lines', 'receipt_lines', 'charge_data', 'receipt_data'])
),
judged AS (
    SELECT model, row_count,
           (SELECT count(*) FROM model_tests t WHERE t.model = m.model AND failures > 0) AS failed,
           EXISTS (FROM model_tests t WHERE list_contains(needs, t.model) AND failures > 0) AS skipped
    FROM model_run m
    LEFT JOIN upstream USING (model)
)
SELECT model, CASE WHEN skipped THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(skipped, NULL, failed) AS failed_tests, if(skipped, NULL, row_count) AS row_count
FROM judged
