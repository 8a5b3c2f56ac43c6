-- Every day and office at which a patient was served or paid.
SELECT patient_id, service_from AS activity_date, office_id FROM billing_header
UNION
SELECT patient_id, receipt_date, office_id FROM receipt_detail WHERE paid_by = 'P'
