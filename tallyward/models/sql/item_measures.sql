-- Each billing line of a known patient with each of its payers, and what the pair adds to every charge measure.
-- Uses: billing_lines, payer_rows
WITH items AS (
    SELECT *,
           line_id = coalesce(nullif(ins_min_line_id, 0), min_line_id) AS on_anchor,
           if(ins_min_line_id <> 0, NULL, 0) AS elsewhere,
           is_pending = 1 AND ins_srid = resp_party_id AND payer_class = resp_party_type AS is_responsible
    FROM billing_lines
    LEFT JOIN payer_rows USING (tran_id, sr_id)
    WHERE patient_id IN (SELECT id FROM patient_master)
)
SELECT *,
       (leads IS NOT FALSE AND patient_rowid = 1)::INTEGER AS patient_count,
       (leads IS NOT FALSE AND ref_rowid = 1)::INTEGER AS patient_visit_count,
       if(line_id IS NULL OR on_anchor, billing_qty, elsewhere) AS cpt_count,
       if(adjustment_bill = 'Y', 0, if(on_anchor, total_billing_amount, elsewhere)) AS charges,
       if(adjustment_bill = 'Y' AND line_id = coalesce(min_line_id, -2), total_billing_amount, 0) AS adjustment_plus,
       if(on_anchor, allowed_amt, elsewhere) AS allowed_amount,
       if(line_id = -1, adjusted_amt, 0) AS pat_write_off,
       if(line_id <> -1, adjusted_amt, 0) AS ins_write_off,
       if(line_id = -1, pat_open_credit, 0) AS open_credit,
       if(line_id = -1 AND is_pending = 1 AND pat_balance > 0, open_balance, 0) AS pat_balance_due,
       if(line_id <> -1 AND is_responsible AND ins_balance > 0, ins_balance, 0) AS ins_balance_due,
       if(line_id = -1, paid, 0) AS pat_net_revenue,
       if(line_id <> -1, paid, 0) AS ins_net_revenue
FROM items
