"""The charge model and its drill-down reports."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, row_number, when

from tallyward.functions.columns import ColumnLike, alias_columns
from tallyward.functions.dates import month_start
from tallyward.functions.flags import reported_service_date
from tallyward.functions.money import cast_total_columns, coalesce_zero
from tallyward.models.entities import (
    bill_lines,
    bills,
    repartition_by_line,
    get_line_partition_count,
    payer_lines,
    with_bill,
)
from tallyward.models.layout import (
    AMOUNT_COLUMNS,
    CHARGE_ROW,
    LABEL_TYPES,
    PAYER_LABELS,
    needs_lookup,
    conform_to_mart_schema,
)
from tallyward.models.lines import (
    collapse_lines,
    stage_lines,
    with_creators,
    with_texts,
)
from tallyward.models.masters import with_employee, with_party
from tallyward.models.measures import (
    line_level_measures,
    balance_measures,
    first_visit_measures,
    item_copies,
    settlement_measures,
    with_aging,
    with_totals,
)
from tallyward.models.patients import (
    PATIENT_LABELS,
    with_known_patient,
    with_patient_keys,
    with_patient_labels,
)
from tallyward.models.payers import (
    build_payer_balances,
    billing_order_window,
    with_open_balance,
    with_paid,
)
from tallyward.operators.copies import replicate_rows
from tallyward.session import checkpoint
from tallyward.sources import Source, Sources, open_sources
from tallyward.sources.schemas import LINE_KEY, PAYER_KEY

# Default payer labels for a line with no payer, and for a payer line with no known plan or carrier.
NO_PAYER = "(Zero Charge)"
NO_INSURER = "Patient Responsible"

# Items are grouped by these keys and by payer. The other labels depend on them and are looked up after the shuffle.
GROUP_KEYS = """
    patient_id referral_party_id first_type bill_no service_date office_id doctor_id perf_provider_id
    billing_id cpt_descr bill_created_by cpt_created_by billheader_created_date billdetail_created_date
""".split()

# The subset of group keys used to repartition items. None of them requires a lookup.
SHUFFLE_KEYS = ["service_date", "bill_no", "patient_id", "billing_id"]

# Measures reported as a patient portion, an insurance portion and a total.
SPLIT_MEASURES = ["write_off", "balance_due", "net_revenue"]


def build_charge_data(
    src: Sources,
    as_of: date | None = None,
    billing_lines: DataFrame | None = None,
    first_lines: DataFrame | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Build the charge model, aggregated by patient, bill, day, provider, payer and procedure.

    The measures are counts, charges, write-offs, balances and net revenue. Balances are aged to ``as_of`` (default:
    today). ``billing_lines`` is staged from ``src`` unless provided. If ``src`` contains only a subset of the bills,
    ``first_lines`` must be the result of ``get_first_lines`` over all bills.

    Few items share a group, so pre-aggregating would only widen the shuffled rows. Items are instead shuffled with
    their ids and raw amounts, then labelled and aggregated. With ``by_day`` they are range-partitioned by service date.
    """
    if billing_lines is None:
        lines = _build_patient_lines(src, PATIENT_LABELS, first_lines)
    else:
        lines = _patient_lines_from_model(src, billing_lines)
    items = _join_payer_lines(lines, build_payer_balances(src))
    items = (items.repartitionByRange if by_day else items.repartition)(
        get_line_partition_count(src), *SHUFFLE_KEYS
    )
    items = _with_payer_labels(
        with_texts(items, src) if billing_lines is None else items, src
    )
    aggregated = _sum_items(
        items, GROUP_KEYS + PAYER_LABELS, _all_measures(), *SPLIT_MEASURES
    )
    return conform_to_mart_schema(
        with_aging(_with_names(aggregated, src, LABEL_TYPES), as_of)
    )


def build_itemized_charges(
    src: Sources, as_of: date | None = None, labels: Collection[str] = ()
) -> DataFrame:
    """Build the charge model with one row per item, so that reports can skip the model's widest shuffle.

    Labels that require a lookup are null unless listed in ``labels``. Treating null as 0, every measure sums to the
    same value as in the aggregated model. This includes the totals: a total is null only when all items belong to one
    side (patient or insurance), in which case the other side's portion is 0.
    """
    items = _join_payer_lines(
        _build_patient_lines(src, labels), build_payer_balances(src)
    )
    if needs_lookup(labels, *PAYER_LABELS):
        items = _with_payer_labels(items, src)
    keys = [name for name in GROUP_KEYS + PAYER_LABELS if name in items.columns]
    item_measures = with_totals(
        items.select(*keys, *alias_columns(_all_measures())), *SPLIT_MEASURES
    )
    return conform_to_mart_schema(
        with_aging(_with_names(item_measures, src, labels), as_of)
    )


def charge_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return every line and payer underlying the charge model, with its reporting labels."""
    src = open_sources(spark, source)
    items = _join_payer_lines(_build_patient_lines(src, LABEL_TYPES), payer_lines(src))
    items = checkpoint(
        items.select(
            *PAYER_KEY, *GROUP_KEYS, "insurance_id", item_copies().alias("item_copies")
        )
    )
    labelled = _with_names(
        _with_payer_labels(replicate_rows(items, "item_copies"), src), src, LABEL_TYPES
    )
    return labelled.selectExpr(*PAYER_KEY, *LABEL_TYPES)


def anchored_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Sum quantity, charge and allowed amount per bill and payer, attributing each line to a single payer."""
    src = open_sources(spark, source)
    return _sum_items(
        _join_payer_lines(_build_patient_lines(src), payer_lines(src)),
        ["tran_id", "line_id"],
        line_level_measures(),
    )


def first_visit_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count new patients and visits per office, month and plan.

    Each is counted once across the full history, so the counts are additive.
    """
    src = open_sources(spark, source)
    keys = ["office_id", month_start("service_date").alias("month"), "insurance_id"]
    return _sum_items(
        _join_payer_lines(_build_patient_lines(src), payer_lines(src)),
        keys,
        first_visit_measures(),
    )


def write_offs_net_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Sum write-offs, open credit and collected revenue per bill, including bills excluded from the mart."""
    src = open_sources(spark, source)
    items = _join_payer_lines(bill_lines(src), with_paid(payer_lines(src), src))
    return _sum_items(
        items, ["tran_id"], settlement_measures(), "write_off", "net_revenue"
    ).select(
        "tran_id",
        *(f"{prefix}_write_off" for prefix in ("pat", "ins", "total")),
        "open_credit",
        *(f"{prefix}_net_revenue" for prefix in ("pat", "ins", "total")),
    )


def receivable_aging(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return patient and responsible insurer balances per bill and service date, aged to ``as_of`` (default: today)."""
    src = open_sources(spark, source)
    items = _join_payer_lines(
        bill_lines(src, texts=["form_flag", "resp_party_type"]),
        with_open_balance(payer_lines(src), src),
    )
    items = with_bill(items, bills(src)).withColumn(
        "line_copies", expr("line_copies * bill_copies")
    )
    keys = ["tran_id", reported_service_date().alias("actual_date")]
    return with_aging(_sum_items(items, keys, balance_measures(), "balance_due"), as_of)


def _build_patient_lines(
    src: Sources, labels: Collection[str] = (), first_lines: DataFrame | None = None
) -> DataFrame:
    """Build the collapsed billing lines of known patients, with the columns needed to look up ``labels``."""
    with_patient = (
        with_patient_keys
        if needs_lookup(labels, *PATIENT_LABELS)
        else with_known_patient
    )
    lines = stage_lines(
        src, with_patient(bills(src).drop("adjustment_bill"), src, "inner"), first_lines
    )
    return (
        with_creators(lines, src)
        if needs_lookup(labels, "bill_created_by", "cpt_created_by")
        else lines
    )


def _patient_lines_from_model(src: Sources, billing_lines: DataFrame) -> DataFrame:
    """Derive the collapsed billing lines of known patients from the full ``billing_lines`` model.

    Only the line keys are shuffled for the patient join; the result is then joined back to the lines.
    """
    keys = with_patient_keys(
        billing_lines.select(*LINE_KEY, "patient_id"), src, "inner"
    )
    keys = repartition_by_line(
        keys.drop("patient_id", "known_patient_id"), src
    ).distinct()
    return collapse_lines(repartition_by_line(billing_lines, src)).join(keys, LINE_KEY)


def _join_payer_lines(lines: DataFrame, payers: DataFrame) -> DataFrame:
    """Left join lines to their payer lines, flagging the first payer in billing order."""
    payers = payers.withColumn(
        "is_first_payer", row_number().over(billing_order_window()) == 1
    )
    return lines.join(payers, LINE_KEY, "left").withColumn(
        "payer_copies", expr("coalesce(payer_copies, 1)")
    )


def _all_measures() -> dict[str, Column]:
    return (
        first_visit_measures()
        | line_level_measures()
        | settlement_measures()
        | balance_measures()
    )


def _sum_items(
    items: DataFrame,
    keys: Sequence[ColumnLike],
    measures: Mapping[str, Column],
    *totals: str,
) -> DataFrame:
    aggregated = items.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    return cast_total_columns(with_totals(aggregated, *totals), *AMOUNT_COLUMNS)


def _with_payer_labels(items: DataFrame, src: Sources) -> DataFrame:
    items = with_party(
        items,
        src,
        "plan",
        "insurance_id",
        plan_id="srno",
        insurance_plan="name",
        owner="carrier_id",
    )
    items = with_party(
        items, src, "carrier", "owner", carrier_id="srno", insurance_carrier="name"
    )
    fallback = when(isnull("line_id"), NO_PAYER).otherwise(NO_INSURER)
    return items.withColumns(
        {
            "plan_id": coalesce_zero("plan_id"),
            "insurance_plan": coalesce("insurance_plan", fallback),
            "carrier_id": coalesce_zero("carrier_id"),
            "insurance_carrier": coalesce("insurance_carrier", fallback),
        }
    )


def _with_names(df: DataFrame, src: Sources, labels: Collection[str]) -> DataFrame:
    """Add the labels derived from the group keys, running only the lookups needed for ``labels``."""
    if needs_lookup(labels, "office_code", "office"):
        df = with_party(
            df, src, "office", "office_id", office_code="office_code", office="name"
        )
    for label, employee_id_col in {
        "provider": "doctor_id",
        "performing_provider": "perf_provider_id",
    }.items():
        if label in labels:
            df = with_employee(df, src, employee_id_col, label)
    if needs_lookup(labels, *PATIENT_LABELS):
        df = with_patient_labels(df, src)
    return df.withColumns(
        {
            "row_type": lit(CHARGE_ROW),
            "bill_no": col("bill_no").cast("string"),
            "actual_date": col("service_date"),
            "perf_doctor_id": col("perf_provider_id"),
        }
    )
