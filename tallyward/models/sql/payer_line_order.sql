-- Every payer line with its place in the billing order: the patient comes between 999 and 1000.
SELECT tran_id, sr_id,
       row_number() OVER (PARTITION BY tran_id, sr_id ORDER BY if(line_id = -1, 999.5, line_id)) AS line_rowid,
       line_id, insurance_id,
       coalesce(MAP {'I': 'CI', 'P': 'PI'}[ins_category], 'P') AS resp_party_type
FROM billing_subdetail
