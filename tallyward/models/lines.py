"""The billing_lines model: bill lines with their bill, procedure, creators, fee and row numbers.

The model is defined by ``stage_lines``. Its published form has one row per combination of source header, line, case
row and matching fee, including duplicates. It is built in a collapsed form, with one row per line plus:

* ``line_copies``: the number of published rows the line represents,
* ``allowed_total``: the sum of their allowed amounts,
* ``opens_patient``, ``opens_visit``: whether one of them is the first row of its patient or visit.

The charge model reads the collapsed form. ``expand_lines`` expands it into numbered rows, and ``collapse_lines``
does the reverse.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, inline_outer, min_by

from tallyward.functions.dates import to_utc_date
from tallyward.functions.flags import (
    is_adjustment_bill,
    reported_procedure_code,
    reported_service_date,
)
from tallyward.models.entities import (
    build_billed_lines,
    bills,
    repartition_by_line,
    get_known_procedure_lines,
)
from tallyward.models.fees import build_fee_calendar, with_fee
from tallyward.models.masters import with_code, with_creator
from tallyward.operators.copies import replicate_rows
from tallyward.operators.running import running_sum
from tallyward.session import checkpoint
from tallyward.sources import Sources
from tallyward.sources.schemas import BILL_KEY, LINE_KEY

# Output columns in schema order, excluding the three trailing row number columns.
VALUE_COLUMNS = """
    tran_id sr_id bill_no service_date total_amount patient_id ref_id doctor_id perf_provider_id office_id
    billing_id cpt_descr billing_amt billing_qty adjustment_bill total_billing_amount allowed_amt
    total_ins_paid total_patient_paid total_ins_writeoff total_patient_writeoff
    is_pending min_line_id ins_min_line_id ins_balance pat_balance resp_party_id resp_party_type pat_open_credit
    bill_created_by cpt_created_by billheader_created_date billdetail_created_date
""".split()

# Maps each column added by ``with_texts`` to its join key.
TEXT_LOOKUP_KEYS = {
    "cpt_descr": "lookup_code",
    "bill_created_by": "bill_createdby_id",
    "cpt_created_by": "createdby_id",
}

# Maps each row number column to the column its numbering is partitioned by.
ROW_NUMBERS = {"rowid": "tran_id", "ref_rowid": "ref_id", "patient_rowid": "patient_id"}

# A page is a bucket of one bill's lines whose sr_id differs only in this many low bits, so at most 1,024 lines.
PAGE_BITS = 10
PAGE_KEY = ["tran_id", "page"]


def build_billing_lines(src: Sources) -> DataFrame:
    """Build the fully expanded billing_lines model."""
    return with_texts(expand_lines(stage_lines(src)), src).select(
        *VALUE_COLUMNS, *ROW_NUMBERS
    )


def stage_lines(
    src: Sources, headers: DataFrame | None = None, first_lines: DataFrame | None = None
) -> DataFrame:
    """Build the collapsed model without creator names, dropping lines that lack a bill or a known procedure.

    ``headers`` may be a subset of ``bills``; any extra columns are passed through. If ``src`` holds only part of
    the history, ``first_lines`` must be the result of ``get_first_lines`` over the full history.
    """
    flags = (
        repartition_by_line(
            get_first_lines(src) if first_lines is None else first_lines, src
        )
        .groupBy(LINE_KEY)
        .agg(
            expr("bool_or(scope = 'patient_id') as opens_patient"),
            expr("bool_or(scope = 'ref_id') as opens_visit"),
        )
    )
    billed_lines = build_billed_lines(
        src, bills(src) if headers is None else headers
    ).join(flags, LINE_KEY, "left")
    matched_lines = with_code(
        billed_lines, src, "procedure", "lookup_code", "inner", cpt_descr="descr"
    )
    source_row_count = expr("line_copies * bill_copies * coalesce(case_copies, 1)")
    return with_fee(matched_lines, src, build_fee_calendar(src)).withColumns(
        {
            "deliveries": source_row_count,
            "line_copies": source_row_count * expr("coalesce(fee_copies, 1)"),
            "allowed_total": source_row_count * col("fee_total"),
            "service_date": reported_service_date(),
            "billing_id": reported_procedure_code(),
            "total_amount": col("total_amt"),
            "total_billing_amount": col("amount"),
            "billheader_created_date": to_utc_date("bill_created_date"),
            "billdetail_created_date": to_utc_date("created_date"),
        }
    )


def with_creators(lines: DataFrame, src: Sources) -> DataFrame:
    """Add the names of the employees who created the bill and the line."""
    lines = with_creator(lines, src, "bill_createdby_id", "bill_created_by")
    return with_creator(lines, src, "createdby_id", "cpt_created_by")


def with_texts(lines: DataFrame, src: Sources) -> DataFrame:
    """Add the procedure description and creator names. Joining them late keeps them out of earlier shuffles."""
    return with_creators(
        with_code(
            lines.drop("cpt_descr"), src, "procedure", "lookup_code", cpt_descr="descr"
        ),
        src,
    )


def expand_lines(collapsed_lines: DataFrame) -> DataFrame:
    """Expand collapsed lines into individual rows, numbered within each bill, visit and patient.

    Only per-page row counts are sorted by visit and patient; the wide rows are sorted within a page. The result has
    the join keys in ``TEXT_LOOKUP_KEYS`` instead of the text columns.
    """
    value_columns = [TEXT_LOOKUP_KEYS.get(name, name) for name in VALUE_COLUMNS]
    line_columns = [name for name in value_columns if name != "allowed_amt"]
    lines = checkpoint(
        collapsed_lines.select(
            *line_columns, "deliveries", inline_outer("fees")
        ).selectExpr(
            *value_columns,
            f"shiftright(sr_id, {PAGE_BITS}) as page",
            "deliveries * coalesce(fee_copies, 1) as copies",
        )
    )
    running_window = (
        Window.partitionBy(PAGE_KEY)
        .orderBy("sr_id", "allowed_amt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    page_counts = checkpoint(
        lines.groupBy(*PAGE_KEY, "ref_id", "patient_id").agg(
            F.sum("copies").alias("page_rows")
        )
    )
    lines_with_offsets = lines.join(
        _compute_page_offsets(page_counts), PAGE_KEY
    ).withColumn("through_line", F.sum("copies").over(running_window))
    expanded_lines = replicate_rows(
        lines_with_offsets,
        "copies",
        at_most=page_counts.agg(F.max("page_rows")).first()[0] or 0,
    )
    row_number_exprs = [
        f"before_{name} + through_line - copies + copy as {name}"
        for name in ROW_NUMBERS
    ]
    return expanded_lines.selectExpr(*value_columns, *row_number_exprs)


def collapse_lines(billing_lines: DataFrame) -> DataFrame:
    """Collapse a stored, expanded model to one row per line. Extra line-level columns are passed through."""
    line_columns = [
        name
        for name in billing_lines.columns
        if name not in (*LINE_KEY, "allowed_amt", *ROW_NUMBERS)
    ]
    return billing_lines.groupBy(LINE_KEY).agg(
        *(expr(f"max({name}) as {name}") for name in line_columns),
        bool_or(is_adjustment_bill()).alias("is_adjustment"),
        expr("count(*) as line_copies"),
        expr("sum(allowed_amt) as allowed_total"),
        expr("bool_or(patient_rowid = 1) as opens_patient"),
        expr("bool_or(ref_rowid = 1) as opens_visit"),
    )


def get_first_lines(src: Sources) -> DataFrame:
    """Return the first line of each patient and each visit, treating null ids as a group of their own.

    ``scope`` is 'patient_id' or 'ref_id', and ``member`` holds that id. Using a minimum allows partial aggregation
    before the shuffle, so skewed keys such as a walk-in account or the null visit need no sort.
    """
    first_lines = (
        get_known_procedure_lines(src)
        .groupBy(BILL_KEY)
        .agg(F.min("sr_id").alias("sr_id"))
    )
    return (
        first_lines.join(bills(src), BILL_KEY)
        .unpivot(LINE_KEY, ["patient_id", "ref_id"], "scope", "member")
        .groupBy("scope", "member")
        .agg(
            F.min("tran_id").alias("tran_id"), min_by("sr_id", "tran_id").alias("sr_id")
        )
    )


def _compute_page_offsets(page_counts: DataFrame) -> DataFrame:
    """Count the rows preceding each page within its bill, visit and patient."""
    unpivoted = page_counts.unpivot(
        [*PAGE_KEY, "page_rows"], list(ROW_NUMBERS.values()), "scope", "member"
    )
    running_counts = running_sum(
        unpivoted, ["member", "scope"], PAGE_KEY, through_page="page_rows"
    )
    offset_exprs = [
        expr(
            f"max(through_page - page_rows) filter (where scope = '{scope}') as before_{name}"
        )
        for name, scope in ROW_NUMBERS.items()
    ]
    return running_counts.groupBy(PAGE_KEY).agg(*offset_exprs)
