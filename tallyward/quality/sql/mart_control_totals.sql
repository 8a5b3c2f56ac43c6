-- Four totals of the mart against the distinct source rows.
-- Uses: final_bill, bill_lines, payer_lines
WITH receipts AS (
    SELECT DISTINCT * FROM receipt_detail
),
sides(measure, in_mart, in_source) AS (
    SELECT 'charges', sum(coalesce(charges, 0) + coalesce(adjustment_plus, 0)), (SELECT sum(amount) FROM bill_lines)
    FROM final_bill
    UNION ALL
    SELECT 'write_off', sum(coalesce(pat_write_off, 0) + coalesce(ins_write_off, 0)),
           (SELECT sum(adjusted_amt) FROM payer_lines)
    FROM final_bill
    UNION ALL SELECT 'gross_revenue', sum(gross_revenue), (SELECT sum(amount) FROM receipts) FROM final_bill
    UNION ALL SELECT 'refund', sum(refund), (SELECT sum(refund_amount) FROM receipts) FROM final_bill
)
SELECT measure, coalesce(in_mart, 0) AS mart_total, coalesce(in_source, 0) AS source_total,
       mart_total - source_total AS difference, difference = 0 AS balanced
FROM sides
