-- Every delivered payer line with its balances, its class and whether it is the first of its bill line.
-- Uses: payer_line_order, payer_lines, payer_line_balances
SELECT tran_id, sr_id, line_id, p.insurance_id, p.ins_srid, p.adjusted_amt, b.open_balance, b.paid,
       o.resp_party_type AS payer_class, o.line_rowid = 1 AS leads
FROM payer_line_order o
JOIN payer_lines p USING (tran_id, sr_id, line_id)
JOIN payer_line_balances b USING (tran_id, sr_id, line_id)
