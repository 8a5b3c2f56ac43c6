-- Each patient's entries with the running balance.
-- Uses: bills, bill_movements
SELECT patient_id, coalesce(booked_on, service_from) AS entry_date, entry_type, tran_id, receipt_id, amount,
       sum(amount) OVER (PARTITION BY patient_id ORDER BY entry_date, entry_type, tran_id, receipt_id) AS balance
FROM bills JOIN bill_movements USING (tran_id)
WHERE patient_id IS NOT NULL AND service_from IS NOT NULL AND amount <> 0
