-- Each patient with referrer and first patient type.
WITH first_types AS (
    SELECT DISTINCT ON (patient_id) patient_id, patient_type
    FROM patient_type_detail
    ORDER BY patient_id, srno NULLS FIRST, patient_type NULLS FIRST
)
SELECT p.id AS patient_id, p.patient_no, p.lastname || ', ' || p.firstname AS patient,
       k.code AS patient_type, k.descr AS patient_type_description, r.srno AS ref_party_id, r.name AS referral_source
FROM patient_master p
LEFT JOIN first_types t ON t.patient_id = p.id
LEFT JOIN code_master k ON k.kind = 'patient_type' AND k.code = t.patient_type
LEFT JOIN party_master r ON r.kind = 'referrer' AND r.srno = p.referral_party_id
