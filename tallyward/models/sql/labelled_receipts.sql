-- Every receipt row with its payer and what it adds to the receipt measures.
WITH applied_sums AS (
    SELECT tran_id AS receipt_id, sum(amount) AS applied,
           sum(if(regexp_full_match(op_type, ' *[+]?0*1 *'),
                  coalesce(amount, 0)::DECIMAL(28, 2) - coalesce(refund_amount, 0), 0)) AS excess
    FROM receipt_subdetail
    GROUP BY ALL
),
planned AS (
    SELECT *, if(paid_by = 'I', ins_type, NULL) AS given_as, if(given_as = 'P', insurance_id, 0) AS plan_id
    FROM receipt_detail
),
resolved AS (
    SELECT r.*, p.name AS plan_name,
           if(given_as = 'P', p.carrier_id, if(given_as = 'C', insurance_carrier_id, 0)) AS carrier_id
    FROM planned r
    LEFT JOIN party_master p ON p.kind = 'plan' AND p.srno = r.plan_id
)
SELECT r.*,
       if(paid_by = 'P', 'Patient Paid', coalesce(c.name, 'All Insurance Carrier')) AS insurance_carrier,
       if(paid_by = 'P', 'Patient Paid', coalesce(plan_name, 'All Insurance Plan')) AS insurance_plan,
       amount AS gross_revenue, refund_amount AS refund,
       if(payment_type = 'A', 0, excess) AS over_paid,
       if(payment_type IS DISTINCT FROM 'A' AND paid_by = 'I', unapply_amount, 0) AS rmp,
       if(payment_type = 'A', applied + coalesce(unapply_amount, 0) - coalesce(refund_amount, 0), 0)
           AS adjustment_negative
FROM resolved r
LEFT JOIN party_master c ON c.kind = 'carrier' AND c.srno = r.carrier_id
LEFT JOIN applied_sums USING (receipt_id)
