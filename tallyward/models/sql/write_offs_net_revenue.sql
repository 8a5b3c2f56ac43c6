-- Write-offs, open credit and collected money per bill.
-- Uses: payer_rows
SELECT tran_id,
       sum(if(line_id = -1, adjusted_amt, 0)) AS pat_write_off,
       sum(if(line_id <> -1, adjusted_amt, 0)) AS ins_write_off,
       pat_write_off + ins_write_off AS total_write_off,
       sum(if(line_id = -1, pat_open_credit, 0)) AS open_credit,
       sum(if(line_id = -1, paid, 0)) AS pat_net_revenue,
       sum(if(line_id <> -1, paid, 0)) AS ins_net_revenue,
       pat_net_revenue + ins_net_revenue AS total_net_revenue
FROM billing_detail
LEFT JOIN payer_rows USING (tran_id, sr_id)
GROUP BY tran_id
