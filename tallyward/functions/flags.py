"""Expressions that decode the billing system's flags. Matching is exact and case-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyward.sources.schemas import PATIENT_LINE


def is_adjustment_bill() -> Column:
    return expr("adjustment_bill <=> 'Y'")


def is_patient_line() -> Column:
    return expr(f"line_id = {PATIENT_LINE}")


def is_insurer_line() -> Column:
    return expr(f"line_id <> {PATIENT_LINE}")


def is_settled() -> Column:
    return expr("is_pending = 0")


def has_patient_balance() -> Column:
    return expr("is_pending = 1 and pat_balance > 0")


def has_insurer_balance() -> Column:
    return expr("is_pending = 1 and ins_balance > 0")


def paid_by_patient() -> Column:
    return expr("paid_by = 'P'")


def paid_by_insurer() -> Column:
    return expr("paid_by = 'I'")


def is_adjustment_receipt() -> Column:
    return expr("payment_type <=> 'A'")


def is_payment_receipt() -> Column:
    """Check whether a receipt is a payment. A null ``payment_type`` is neither a payment nor an adjustment."""
    return expr("payment_type <> 'A'")


def category_number() -> Column:
    """Map a payer line's insurance category to 1 ('I') or 2 ('P'), or null for any other value."""
    return expr("case ins_category when 'I' then 1 when 'P' then 2 end")


def payer_class() -> Column:
    """Map a payer line's ``category_number`` to the responsible-party code used on bill lines."""
    return expr("case category_number when 1 then 'CI' when 2 then 'PI' else 'P' end")


def reported_service_date() -> Column:
    """Return the service date for reporting: the line's date on a case form, otherwise the bill's."""
    return expr("if(form_flag = 'U', service_date, service_from)")


def reported_procedure_code() -> Column:
    """Return the procedure code for reporting: the case code on a case form, otherwise the line's code."""
    return expr("if(form_flag = 'U', case_code, billing_id)")
