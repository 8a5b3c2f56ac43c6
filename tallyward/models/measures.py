"""Charge measure expressions per item, where an item is a bill line left-joined to one of its payer lines.

Null and 0 are intentionally distinct: sums skip nulls, a sum of only nulls is null, and a total is null if either
of its two components is null.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from tallyward.functions import flags
from tallyward.functions.columns import ColumnLike, column
from tallyward.functions.dates import age_buckets, age_in_days

# Sentinel for a null min_line_id on adjustment bills.
NO_LINE = -2


def item_copies() -> Column:
    """Return the number of identical rows that an item represents."""
    return expr("line_copies * payer_copies")


def first_visit_measures() -> dict[str, Column]:
    """Count each patient and visit once across the full history, on the first payer of its first line."""
    return {
        "patient_count": expr(
            "if(opens_patient and is_first_payer is not false, 1, 0)"
        ),
        "patient_visit_count": expr(
            "if(opens_visit and is_first_payer is not false, 1, 0)"
        ),
    }


def line_level_measures() -> dict[str, Column]:
    """Return line-level measures, attributed to a single payer to avoid double counting.

    Insured lines use the stored first insurer, and other payers get null. Uninsured lines use the first payer, and
    other payers get 0.
    """
    is_attributed_payer = expr(
        "line_id = if(ins_min_line_id <> 0, ins_min_line_id, min_line_id)"
    )
    other_payer_value = expr("if(ins_min_line_id <> 0, null, 0)")

    def attribute_to_payer(
        column_name: str, condition: Column = is_attributed_payer
    ) -> Column:
        return when(condition, col(column_name)).otherwise(other_payer_value)

    is_adjustment = col("is_adjustment")
    is_adjustment_payer = is_adjustment & expr(
        f"line_id = coalesce(min_line_id, {NO_LINE})"
    )
    measures = _scale_by_copies(
        cpt_count=attribute_to_payer(
            "billing_qty", condition=is_attributed_payer | isnull("line_id")
        ),
        charges=_value_or_zero(
            ~is_adjustment, attribute_to_payer("total_billing_amount")
        ),
        adjustment_plus=_value_or_zero(is_adjustment_payer, "total_billing_amount"),
    )
    return measures | {
        "allowed_amount": attribute_to_payer("allowed_total") * col("payer_copies")
    }


def settlement_measures() -> dict[str, Column]:
    """Return write-off, overpayment and net revenue measures, split between the patient and the insurers."""
    is_patient = flags.is_patient_line()
    is_insurer = flags.is_insurer_line()
    return _scale_by_copies(
        pat_write_off=_value_or_zero(is_patient, "adjusted_amt"),
        ins_write_off=_value_or_zero(is_insurer, "adjusted_amt"),
        open_credit=_value_or_zero(is_patient, "pat_open_credit"),
        pat_net_revenue=_value_or_zero(is_patient, "paid"),
        ins_net_revenue=_value_or_zero(is_insurer, "paid"),
    )


def balance_measures() -> dict[str, Column]:
    """Return balances due: open aging items for the patient, and the line's ins_balance for the responsible insurer."""
    is_responsible_party = expr("ins_srid = resp_party_id") & (
        flags.payer_class() == col("resp_party_type")
    )
    return _scale_by_copies(
        pat_balance_due=_value_or_zero(
            flags.is_patient_line() & flags.has_patient_balance(), "open_balance"
        ),
        ins_balance_due=_value_or_zero(
            flags.is_insurer_line()
            & flags.has_insurer_balance()
            & is_responsible_party,
            "ins_balance",
        ),
    )


def with_totals(aggregated: DataFrame, *measures: str) -> DataFrame:
    """Add ``total_<measure>`` as the sum of each measure's aggregated patient and insurer components."""
    return aggregated.selectExpr(
        "*", *(f"pat_{name} + ins_{name} as total_{name}" for name in measures)
    )


def aged_balances(as_of: date | None) -> dict[str, Column]:
    """Assign total_balance_due to an aging bucket based on actual_date. Rows with a null date fall in no bucket."""
    buckets = age_buckets(age_in_days("actual_date", as_of))
    return {
        name: _value_or_zero(in_bucket, "total_balance_due")
        for name, in_bucket in buckets.items()
    }


def with_aging(aggregated: DataFrame, as_of: date | None) -> DataFrame:
    return aggregated.withColumns(aged_balances(as_of))


def _value_or_zero(condition: Column, value: ColumnLike) -> Column:
    return when(condition, column(value)).otherwise(0)


def _scale_by_copies(**measures: Column) -> dict[str, Column]:
    copies = item_copies()
    return {name: value * copies for name, value in measures.items()}
