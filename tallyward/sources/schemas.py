"""Declared schemas and keys of the source tables."""

from pyspark.sql.types import StructType

BILL_KEY = ["tran_id"]
LINE_KEY = ["tran_id", "sr_id"]
PAYER_KEY = ["tran_id", "sr_id", "line_id"]

# The line_id of the patient's share of a bill line; all other values identify an insurer's share.
PATIENT_LINE = -1
FIRST_INSURER_LINE = 1
SECOND_INSURER_LINE = 2

SCHEMAS = {
    "billing_header": """
        tran_id bigint, bill_no bigint, service_from date, total_amt decimal(18,2),
        patient_id bigint, ref_id bigint, doctor_id bigint, perf_provider_id bigint, office_id bigint,
        adjustment_bill string, createdby_id bigint, created_date timestamp
    """,
    "billing_detail": """
        tran_id bigint, sr_id bigint, form_flag string, billing_id string, service_date date,
        billing_amt decimal(18,2), billing_qty decimal(18,2), amount decimal(18,2),
        total_ins_paid decimal(18,2), total_patient_paid decimal(18,2),
        total_ins_writeoff decimal(18,2), total_patient_writeoff decimal(18,2),
        is_pending int, min_line_id int, ins_min_line_id int,
        ins_balance decimal(18,2), pat_balance decimal(18,2), resp_party_id bigint, resp_party_type string,
        pat_open_credit decimal(18,2), createdby_id bigint, created_date timestamp, fee_schedule_id bigint
    """,
    "case_bill_detail": "tran_id bigint, sr_id bigint, billing_id string",
    "billing_subdetail": """
        tran_id bigint, sr_id bigint, line_id int, ins_category string, ins_srid bigint,
        insurance_id bigint, adjusted_amt decimal(18,2)
    """,
    "billing_aging": "tran_id bigint, sr_id bigint, line_id int, amount decimal(18,2), amt_adjusted decimal(18,2)",
    "receipt_detail": """
        receipt_id bigint, receipt_date date, office_id bigint, doctor_id bigint, paid_by string,
        ins_type string, insurance_carrier_id bigint, insurance_id bigint, patient_id bigint,
        payment_type string, amount decimal(18,2), refund_amount decimal(18,2),
        unapply_amount decimal(18,2), created_date timestamp, note string
    """,
    "receipt_subdetail": """
        tran_id bigint, srv_tran_id bigint, srv_sr_id bigint, line_id int, op_type string,
        amount decimal(18,2), refund_amount decimal(18,2)
    """,
    "patient_master": "id bigint, patient_no string, lastname string, firstname string, referral_party_id bigint",
    "patient_type_detail": "patient_id bigint, srno int, patient_type string",
    "fee_schedule": """
        fee_schedule_id bigint, sr_id bigint, cpt_code string, approved_amt decimal(18,2),
        from_date date, to_date date
    """,
    "party_master": "srno bigint, kind string, office_code string, name string, firstname string, carrier_id bigint",
    "code_master": "code string, kind string, descr string",
}


def column_names(table_name: str) -> list[str]:
    return StructType.fromDDL(SCHEMAS[table_name]).names
