-- Settled lines on which the insurer recognised at least 1.00 less than allowed.
-- Uses: bill_lines, payer_lines, fee_lookup
SELECT tran_id, sr_id, l.lookup_code,
       (SELECT insurance_id FROM payer_lines p
        WHERE p.tran_id = l.tran_id AND p.sr_id = l.sr_id AND line_id <> -1
        ORDER BY line_id LIMIT 1) AS insurance_id,
       round(least(amount, allowed_min * billing_qty::DECIMAL(20, 2)), 2) AS expected,
       amount::DECIMAL(28, 2) - coalesce(total_ins_writeoff, 0) AS recognised,
       expected - recognised AS shortfall
FROM bill_lines l JOIN fee_lookup USING (tran_id, sr_id)
WHERE is_pending = 0 AND amount > 0 AND billing_qty > 0 AND total_ins_paid > 0
  AND allowed_min IS NOT NULL AND shortfall >= 1
