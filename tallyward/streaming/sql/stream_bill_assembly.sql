-- The lines entered within a day after their bill, once everything has arrived.
-- Uses: bills, bill_lines
SELECT tran_id, sr_id, patient_id, office_id, if(form_flag = 'U', service_date, service_from) AS service_date, amount,
       (epoch_us(l.created_date) - epoch_us(b.created_date)) // 1000000 AS delay_seconds
FROM bill_lines l JOIN bills b USING (tran_id)
WHERE epoch_us(l.created_date) - epoch_us(b.created_date) BETWEEN 0 AND 86400000000
