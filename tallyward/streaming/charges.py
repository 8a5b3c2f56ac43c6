"""Streaming jobs for newly entered bills and bill lines.

Each ``start_*`` function starts a query that resumes from any existing checkpoint for the same output path.
Each ``stream_*`` job processes all available data and returns the current result. Given a ``trigger_interval``
such as '1 minute', it keeps running instead.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, floor, lit, shiftright, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tallyward.functions.columns import sums
from tallyward.functions.dates import to_utc_date
from tallyward.functions.flags import reported_service_date
from tallyward.functions.money import sum_columns
from tallyward.models.entities import bills
from tallyward.models.lines import PAGE_BITS, PAGE_KEY
from tallyward.operators.intervals import assign_session_numbers
from tallyward.operators.joins import broadcast_if_small
from tallyward.session import new_job_folder
from tallyward.sources import Sources, StoredTable
from tallyward.sources.ranged import RangePartitionedTable
from tallyward.sources.schemas import BILL_KEY, LINE_KEY
from tallyward.streaming.runtime import (
    accumulate_into_table,
    append_to_folder,
    await_all,
    deduplicate_stream,
    read_stream,
    upsert_into_table,
)

WEEK_KEY = ["window_start", "office_id"]
SLOT_KEY = ["createdby_id", "slot"]
SESSION_GAP_MICROS = timedelta(minutes=30) // timedelta(microseconds=1)

ASSEMBLED_LINE_SCHEMA = """
    tran_id bigint, sr_id bigint, patient_id bigint, office_id bigint, service_date date,
    amount decimal(18,2), delay_seconds bigint
"""


def stream_charge_capture(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain each office's line count and amount over sliding 7-day windows, to detect stalled charge entry."""
    table = StoredTable(
        spark,
        f"{output or new_job_folder(spark, 'charge_capture')}/charge_capture",
        WEEK_KEY,
    )
    lines = read_stream(spark, source, "billing_detail")
    await_all(
        start_charge_capture(
            lines, Sources.from_folder(spark, source), table, trigger_interval
        )
    )
    return table.read()


def start_charge_capture(
    lines: DataFrame,
    src: Sources,
    table: StoredTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start accumulating sliding 7-day totals per office into ``table``, which is keyed by ``WEEK_KEY``.

    A window starts at every UTC midnight, so each line falls in seven windows. Lines are pre-aggregated by bill
    and day before the join to bills, and only the daily office totals are exploded into windows.
    Each micro-batch reads only the key ranges containing its bills and writes only the windows it changes.
    """
    offices = RangePartitionedTable(
        bills(src).select("tran_id", "office_id"), "tran_id"
    )
    measures = ["line_count", "amount"]

    def compute_window_increments(batch: DataFrame) -> DataFrame:
        entries = batch.withColumns(
            {"day": to_utc_date("created_date"), "line_count": lit(1)}
        )
        daily_by_bill = broadcast_if_small(
            entries.groupBy("tran_id", "day").agg(*sums(*measures))
        )
        joined = daily_by_bill.join(offices.near(daily_by_bill), BILL_KEY)
        daily_by_office = joined.groupBy("office_id", "day").agg(
            *sums("line_count"), *sum_columns("amount")
        )
        return daily_by_office.selectExpr(
            "explode(sequence(day - 6, day)) as window_start", "office_id", *measures
        )

    return accumulate_into_table(
        _deduplicate_entries(lines, LINE_KEY, "amount"),
        table,
        trigger_interval,
        compute_window_increments,
    )


def stream_bill_assembly(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Join the bill header and line streams, keeping lines entered within a day after their bill."""
    path = f"{output or new_job_folder(spark, 'bill_assembly')}/assembled_lines"
    headers = read_stream(spark, source, "billing_header")
    lines = read_stream(spark, source, "billing_detail")
    await_all(start_bill_assembly(headers, lines, path, trigger_interval))
    return spark.read.schema(ASSEMBLED_LINE_SCHEMA).parquet(path)


def start_bill_assembly(
    headers: DataFrame, lines: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream-stream join of headers and lines, salted by page (a range of ``sr_id`` values) to limit skew.

    A header is replicated to each page of its bill when that page first appears. A typical bill has one page;
    a very long bill has many, which spreads it across tasks.
    """
    headers = _deduplicate_entries(
        headers, BILL_KEY, "patient_id", "office_id", "service_from"
    )
    lines = lines.withColumn("page", shiftright("sr_id", PAGE_BITS))
    replicated_headers = deduplicate_stream(lines.select(PAGE_KEY), PAGE_KEY).join(
        headers, BILL_KEY
    )
    delay_micros_sql = "unix_micros(created_date) - unix_micros(bill_created_date)"
    assembled_lines = (
        _deduplicate_entries(
            lines, LINE_KEY, "page", "form_flag", "service_date", "amount"
        )
        .join(
            replicated_headers.withColumnRenamed("created_date", "bill_created_date"),
            PAGE_KEY,
        )
        .filter(
            expr(delay_micros_sql).between(
                0, timedelta(days=1) // timedelta(microseconds=1)
            )
        )
        .select(
            *LINE_KEY,
            "patient_id",
            "office_id",
            reported_service_date().alias("service_date"),
            "amount",
            expr(f"({delay_micros_sql}) div 1000000").alias("delay_seconds"),
        )
    )
    return append_to_folder(assembled_lines, path, trigger_interval)


def stream_entry_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Sessionize each clerk's line entries. An inactivity gap of over 30 minutes ends a session."""
    table = StoredTable(
        spark,
        f"{output or new_job_folder(spark, 'entry_sessions')}/entry_slots",
        SLOT_KEY,
    )
    await_all(
        start_entry_slots(
            read_stream(spark, source, "billing_detail"), table, trigger_interval
        )
    )
    return entry_sessions(table.read())


def start_entry_slots(
    lines: DataFrame, table: StoredTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start aggregating each clerk's entries into 30-minute tumbling windows (slots).

    ``table`` is keyed by ``SLOT_KEY``. All lines in a slot belong to the same session. Unlike a session, a slot
    keeps its key when a late line merges two sessions, and it is partially aggregated before the shuffle, so a
    high-volume clerk does not cause skew.
    """
    slots = (
        _deduplicate_entries(
            lines.filter("createdby_id is not null"), LINE_KEY, "createdby_id", "amount"
        )
        .groupBy(
            "createdby_id",
            floor(unix_micros("created_date") / SESSION_GAP_MICROS).alias("slot"),
        )
        .agg(
            F.min("created_date").alias("first_entry"),
            F.max("created_date").alias("last_entry"),
            count("*").alias("line_count"),
            *sum_columns("amount"),
        )
    )
    return upsert_into_table(slots, table, trigger_interval)


def entry_sessions(slots: DataFrame) -> DataFrame:
    """Merge each clerk's slots into sessions, including sessions that are still open."""
    start = unix_micros("first_entry")
    end = unix_micros("last_entry")
    return (
        assign_session_numbers(
            slots, ["createdby_id"], start, end, SESSION_GAP_MICROS, "session"
        )
        .groupBy("createdby_id", "session")
        .agg(
            F.min("first_entry").alias("first_entry"),
            F.max("last_entry").alias("last_entry"),
            F.sum("line_count").alias("line_count"),
            *sum_columns("amount"),
        )
        .drop("session")
    )


def _deduplicate_entries(df: DataFrame, key: list[str], *columns: str) -> DataFrame:
    """Deduplicate rows with a non-null ``created_date``, selecting only ``key``, that timestamp and ``columns``.

    The state store holds only the keys.
    """
    return deduplicate_stream(
        df.filter("created_date is not null").select(*key, "created_date", *columns),
        key,
    )
