"""Payer lines: the portions of a bill line billed to insurers and the patient."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallyward.functions.flags import is_patient_line, is_payment_receipt, payer_class
from tallyward.functions.money import cast_total_columns
from tallyward.models.entities import repartition_by_line, open_items, payer_lines
from tallyward.models.payments import applications
from tallyward.operators.copies import replicate_rows
from tallyward.operators.joins import join_parent
from tallyward.sources import Source, Sources, open_sources
from tallyward.sources.schemas import LINE_KEY, PAYER_KEY

# The patient is billed after insurer lines up to this line_id, and before the re-billed ones above it.
PATIENT_BILLING_ORDER = 999

# Amount paid by one row of ``get_payment_applications``.
PAID_AMOUNT_EXPR = "amount * receipt_rows"


def payer_line_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return every payer line with its payer class and its position in the billing order of its bill line."""
    payers = payer_lines(open_sources(spark, source)).withColumn(
        "through", F.sum("payer_copies").over(billing_order_window())
    )
    return replicate_rows(payers, "payer_copies").select(
        *LINE_KEY,
        expr("through - payer_copies + copy as line_rowid"),
        "line_id",
        "insurance_id",
        payer_class().alias("resp_party_type"),
    )


def payer_line_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payer line's open balance and paid amount; each is null when there are no rows to sum."""
    src = open_sources(spark, source)
    amount_columns = ["open_balance", "paid"]
    return cast_total_columns(
        with_balances(payer_lines(src), src).select(*PAYER_KEY, *amount_columns),
        *amount_columns,
    )


def billing_order_window() -> WindowSpec:
    """Return a running window over each bill line's payers in billing order. Expects deduplicated rows."""
    billing_order = when(is_patient_line(), PATIENT_BILLING_ORDER).otherwise(
        col("line_id")
    )
    return (
        Window.partitionBy(LINE_KEY)
        .orderBy(billing_order, is_patient_line())
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_balances(payers: DataFrame, src: Sources) -> DataFrame:
    """Add ``open_balance`` and ``paid``. Both are pre-aggregated per payer line, so the joins are one-to-one."""
    return with_paid(with_open_balance(payers, src), src)


def build_payer_balances(src: Sources) -> DataFrame:
    """Return payer lines with their balances, partitioned by line key so they join to bill lines in one shuffle."""
    payers = payer_lines(src, by_line=True)
    balance_specs = [
        ("open_balance", open_items(src), "open_amount"),
        ("paid", get_payment_applications(src), PAID_AMOUNT_EXPR),
    ]
    for name, df, amount_expr in balance_specs:
        df = repartition_by_line(df.dropna(subset=PAYER_KEY), src)
        payer_totals = df.groupBy(PAYER_KEY).agg(expr(f"sum({amount_expr}) as amount"))
        payer_totals_by_line = payer_totals.groupBy(LINE_KEY).agg(
            expr("map_from_entries(collect_list(struct(line_id, amount))) as sums")
        )
        payers = (
            payers.join(payer_totals_by_line, LINE_KEY, "left")
            .withColumn(name, expr("sums[line_id]"))
            .drop("sums")
        )
    return payers


def with_open_balance(payers: DataFrame, src: Sources) -> DataFrame:
    open_balances = (
        open_items(src).groupBy(PAYER_KEY).agg(expr("sum(open_amount) as open_balance"))
    )
    return payers.join(open_balances, PAYER_KEY, "left")


def with_paid(payers: DataFrame, src: Sources) -> DataFrame:
    paid_amounts = (
        get_payment_applications(src)
        .groupBy(PAYER_KEY)
        .agg(expr(f"sum({PAID_AMOUNT_EXPR}) as paid"))
    )
    return payers.join(paid_amounts, PAYER_KEY, "left")


def get_payment_applications(src: Sources) -> DataFrame:
    """Return payment applications with the multiplier ``receipt_rows``, their receipt's number of payment rows."""
    payment_counts = (
        src["receipt_detail"]
        .filter(is_payment_receipt())
        .groupBy("receipt_id")
        .agg(expr("count(*) as receipt_rows"))
    )
    return join_parent(applications(src), payment_counts, ["receipt_id"], "inner")
