"""Declared data types of the output columns. Downstream consumers of stored results depend on these types."""

COLUMNS_BY_TYPE = {
    "bigint": """
        accounts active_patients added_rows applications bill_count bill_id bills bills_a bills_b carrier_id
        changed_rows checked child_rows claims code_lines cohort_size createdby_id credit_lines delay_seconds doctor_id
        early_bills episode_no failed_tests failures fee_matches fee_schedule_id first_tran_id group_bills group_id
        group_receipts hits insurance_carrier_id insurance_id late_bills line_count line_rowid missing_values office_id
        office_rank open_bills open_lines paid_lines pair_bills parent_id patient_count patient_id patient_rowid
        patient_visit_count patients payer_lines perf_doctor_id perf_provider_id person_id plan_id receipt_id receipts
        ref_id ref_party_id ref_rowid resp_party_id row_count row_id rowid sr_id total_claims tran_id version_count
        visits
    """,
    "boolean": """
        accepted anchor_missing balanced denied reaged
    """,
    "date": """
        activity_date actual_date billdetail_created_date billheader_created_date cohort_month entry_date first_day
        forecast_date last_day last_payment lookup_date month month_end oldest_service receipt_date service_date
        service_month window_start
    """,
    "decimal(18,2)": """
        actual allowed_amt allowed_max allowed_min amount billing_amt billing_qty ins_balance median_price p50 p90 p99
        pat_balance pat_open_credit refund_amount total_amount total_billing_amount total_ins_paid total_ins_writeoff
        total_patient_paid total_patient_writeoff unapply_amount
    """,
    "decimal(28,2)": """
        adjustment_negative adjustment_plus adjustments allocated allowed_amount applied ar_30 ar_30_60 ar_60_90 ar_90
        balance balance_due billed card cash change charges charges_change cheque collected cpt_count cumulative
        difference excess_amount expected gross_revenue gross_revenue_change group_amount header_total ins_balance_due
        ins_net_revenue ins_paid_diff ins_write_off ins_writeoff_diff line_total mart_total month_to_date net_cash
        new_allowed old_allowed open_balance open_credit other over_paid owed paid pat_balance_due pat_net_revenue
        pat_write_off patient_paid_diff patient_writeoff_diff prior_charges received recent_charges recognised refund
        refund_due refunds rmp running_total shortfall source_total total_balance_due total_net_revenue
        total_net_revenue_change total_write_off total_write_off_change transfer unapplied undated written_off
    """,
    "double": """
        adjusted_rate charge_share collected_share forecast gross_collection_rate insurer_days lift mean_days mean_lag
        net_collection_rate over_90_share patient_days predicted raw_rate receipt_share retention revenue_per_patient
        risk total_days
    """,
    "int": """
        actual_ins_min actual_min age_days attempt column_count ins_min_line_id is_pending lag_months level line_id
        max_lag median_days min_line_id months_later p90_days position run segment year
    """,
    "string": """
        adjustment_bill bill_created_by bill_no billing_id child code_a code_b column_name cpt_code cpt_created_by
        cpt_descr direction entry_type ins_type insurance_carrier insurance_plan layer lookup_code materialized measure
        model note office office_code outcome paid_by parent parent_column patient patient_no patient_type
        patient_type_description payment_type performing_provider provider reason referral_source relation
        resp_party_type row_type status table_name test value
    """,
    "timestamp": """
        created_date first_entry last_entry
    """,
}
DEFAULT_TYPES = {
    column: dtype
    for dtype, columns in COLUMNS_BY_TYPE.items()
    for column in columns.split()
}

# Per-job overrides for columns whose type differs from the default.
JOB_TYPE_OVERRIDES = {
    ("billing_lines", "bill_no"): "bigint",
    ("care_episodes", "amount"): "decimal(28,2)",
    ("cash_forecast", "actual"): "decimal(28,2)",
    ("fee_period_overlaps", "amount"): "decimal(28,2)",
    ("patient_ledger", "amount"): "decimal(28,2)",
    ("referral_revenue", "level"): "string",
    ("stream_charge_capture", "amount"): "decimal(28,2)",
    ("stream_entry_sessions", "amount"): "decimal(28,2)",
}


def declared_types(job: str, dtypes: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Return a job's columns with their declared types, falling back to the actual type if none is declared."""
    return [
        (
            column,
            JOB_TYPE_OVERRIDES.get((job, column), DEFAULT_TYPES.get(column, dtype)),
        )
        for column, dtype in dtypes
    ]
