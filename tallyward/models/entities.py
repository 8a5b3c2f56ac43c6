"""Deduplicated bills, bill lines and payer lines, each with a count of its source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from tallyward.functions.flags import category_number, is_adjustment_bill
from tallyward.functions.money import total
from tallyward.models.masters import with_code
from tallyward.operators.copies import deduplicate_with_count
from tallyward.operators.joins import join_parent
from tallyward.sources import Sources
from tallyward.sources.schemas import BILL_KEY, LINE_KEY, PAYER_KEY

LINE_TEXT_COLUMNS = ("form_flag", "billing_id", "resp_party_type")


def bills(src: Sources, condition: Column | None = None) -> DataFrame:
    """Return deduplicated bills matching ``condition``, with the source row count as ``bill_copies``.

    The creator and creation time columns are prefixed with ``bill_`` to avoid colliding with the line columns. Reading
    ``is_adjustment`` instead of the string flag lets deduplication use a hash aggregate and avoid a sort.
    """
    headers = _apply_optional_filter(src["billing_header"], condition).withColumn(
        "is_adjustment", is_adjustment_bill()
    )
    renamed = headers.withColumnsRenamed(
        {name: f"bill_{name}" for name in ("createdby_id", "created_date")}
    )
    return deduplicate_with_count(renamed, BILL_KEY, "bill_copies")


def bill_lines(
    src: Sources, condition: Column | None = None, texts: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated bill lines matching ``condition``, with the source row count as ``line_copies``.

    Only the string columns in ``texts`` are kept. Using them as grouping keys allows a hash aggregate, whereas
    aggregating them with ``max`` would require a sort.
    """
    lines = _apply_optional_filter(src["billing_detail"], condition).drop(
        *(name for name in LINE_TEXT_COLUMNS if name not in texts)
    )
    return deduplicate_with_count(lines, [*LINE_KEY, *texts], "line_copies")


def payer_lines(
    src: Sources, condition: Column | None = None, by_line: bool = False
) -> DataFrame:
    """Return deduplicated payer lines matching ``condition``, with the source row count as ``payer_copies``.

    The only string column is replaced by ``category_number`` so deduplication can use a hash aggregate and avoid a
    sort. If ``by_line`` is set, the result is partitioned by line key.
    """
    payers = _apply_optional_filter(src["billing_subdetail"], condition).withColumn(
        "category_number", category_number()
    )
    payers = payers.drop("ins_category")
    return deduplicate_with_count(
        repartition_by_line(payers, src) if by_line else payers,
        PAYER_KEY,
        "payer_copies",
    )


def repartition_by_line(df: DataFrame, src: Sources) -> DataFrame:
    """Repartition by line key so later per-line aggregations and joins need no further shuffle."""
    return df.repartition(get_line_partition_count(src), *LINE_KEY)


def get_line_partition_count(src: Sources) -> int:
    """Return the number of partitions to use for bill lines and payer lines."""
    return src.tasks_for("billing_detail", "billing_subdetail")


def build_billed_lines(src: Sources, headers: DataFrame) -> DataFrame:
    """Return coded lines joined to ``headers``, with all string columns, partitioned by line key.

    Lines are joined to their bill before deduplication, so one further shuffle covers both deduplication and every
    join on the line key.
    """
    string_columns = [name for name, dtype in headers.dtypes if dtype == "string"]
    lines = repartition_by_line(with_bill(src["billing_detail"], headers), src)
    return _with_case_code(
        deduplicate_with_count(
            lines, [*LINE_KEY, *LINE_TEXT_COLUMNS, *string_columns], "line_copies"
        ),
        src,
        by_line=True,
    )


def build_coded_lines(
    src: Sources, condition: Column | None = None, texts: Sequence[str] = ()
) -> DataFrame:
    """Return ``bill_lines`` with ``case_code`` and ``lookup_code``, the join key for procedures and fees."""
    return _with_case_code(bill_lines(src, condition, ["billing_id", *texts]), src)


def with_bill(df: DataFrame, headers: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row to its bill header. Do any joins on the line key first, while they still need no shuffle."""
    return join_parent(df, headers, BILL_KEY, how)


def get_known_procedure_lines(src: Sources) -> DataFrame:
    """Return the key and ``lookup_code`` of lines with a known procedure. Callers must tolerate duplicates."""
    lines = _with_case_code(src["billing_detail"], src).select(*LINE_KEY, "lookup_code")
    return with_code(lines, src, "procedure", "lookup_code", "inner")


def sum_billed_amounts(src: Sources) -> DataFrame:
    """Return ``line_count`` and the total ``billed`` for each bill that has lines."""
    return (
        bill_lines(src)
        .groupBy(BILL_KEY)
        .agg(count("*").alias("line_count"), total("amount").alias("billed"))
    )


def sum_written_off_amounts(src: Sources) -> DataFrame:
    """Return the total ``written_off`` for each bill that has a write-off."""
    payers = payer_lines(src, col("adjusted_amt") != 0)
    return payers.groupBy(BILL_KEY).agg(total("adjusted_amt").alias("written_off"))


def open_items(src: Sources) -> DataFrame:
    """Return outstanding aging items with their ``open_amount``. Identical rows are instalments, not duplicates."""
    items = src["billing_aging"].filter("amount > amt_adjusted")
    return items.selectExpr(*PAYER_KEY, "amount - amt_adjusted as open_amount")


def _with_case_code(lines: DataFrame, src: Sources, by_line: bool = False) -> DataFrame:
    cases = src["case_bill_detail"].withColumnRenamed("billing_id", "case_code")
    cases = repartition_by_line(cases, src) if by_line else cases
    lines = lines.join(
        deduplicate_with_count(cases, cases.columns, "case_copies"), LINE_KEY, "left"
    )
    return lines.withColumn("lookup_code", expr("coalesce(billing_id, case_code)"))


def _apply_optional_filter(df: DataFrame, condition: Column | None) -> DataFrame:
    return df if condition is None else df.filter(condition)
