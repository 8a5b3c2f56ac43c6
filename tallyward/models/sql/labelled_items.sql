-- The items with their measures and, as one struct, the 25 labels they are reported under.
-- Uses: item_measures, patient_dimension
WITH providers AS (
    SELECT srno, name || ', ' || firstname AS label FROM party_master WHERE kind = 'employee'
),
items AS (
    SELECT *, if(line_id IS NULL, '(Zero Charge)', 'Patient Responsible') AS unnamed_payer FROM item_measures
)
SELECT i.*, {
    patient_id: i.patient_id, bill_no: i.bill_no::VARCHAR, actual_date: i.service_date, row_type: 'C',
    office_id: i.office_id, office_code: o.office_code, office: o.name,
    doctor_id: i.doctor_id, provider: (SELECT label FROM providers WHERE srno = i.doctor_id),
    perf_doctor_id: i.perf_provider_id,
    performing_provider: (SELECT label FROM providers WHERE srno = i.perf_provider_id),
    carrier_id: coalesce(c.srno, 0), insurance_carrier: coalesce(c.name, unnamed_payer),
    plan_id: coalesce(n.srno, 0), insurance_plan: coalesce(n.name, unnamed_payer),
    ref_party_id: p.ref_party_id, referral_source: p.referral_source,
    patient_type: p.patient_type, patient_type_description: p.patient_type_description,
    bill_created_by: i.bill_created_by, cpt_created_by: i.cpt_created_by,
    billheader_created_date: i.billheader_created_date, billdetail_created_date: i.billdetail_created_date,
    billing_id: i.billing_id, cpt_descr: i.cpt_descr
} AS labels
FROM items i
JOIN patient_dimension p USING (patient_id)
LEFT JOIN party_master o ON o.kind = 'office' AND o.srno = i.office_id
LEFT JOIN party_master n ON n.kind = 'plan' AND n.srno = i.insurance_id
LEFT JOIN party_master c ON c.kind = 'carrier' AND c.srno = n.carrier_id
