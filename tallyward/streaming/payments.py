"""Streaming jobs for receipts and payment applications.

Each ``start_*`` function starts queries that resume from any existing checkpoint for the same output path.
Each ``stream_*`` job processes all available data and returns the current result. Given a ``trigger_interval``
such as '1 minute', it keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sha2, unhex, when
from pyspark.sql.streaming import StreamingQuery

from tallyward.functions.money import cast_to_total_type, coalesce_zero, total
from tallyward.models.entities import sum_billed_amounts, sum_written_off_amounts
from tallyward.models.receipts import with_office, with_payer
from tallyward.operators.joins import broadcast_if_small
from tallyward.session import new_job_folder
from tallyward.sources import Sources, StoredTable
from tallyward.sources.ranged import RangePartitionedTable
from tallyward.sources.schemas import BILL_KEY, SCHEMAS
from tallyward.streaming.runtime import (
    append_to_folder,
    await_all,
    deduplicate_stream,
    read_stream,
    upsert_into_table,
)

DAILY_KEY = ["receipt_date", "office_id", "carrier_id", "insurance_carrier"]


def stream_receipt_landing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Ingest receipts into a landing folder, dropping duplicates and quarantining rows without an ID."""
    folder = output or new_job_folder(spark, "receipt_landing")
    await_all(
        *start_receipt_landing(
            read_stream(spark, source, "receipt_detail"), folder, trigger_interval
        )
    )
    return spark.read.schema(SCHEMAS["receipt_detail"]).parquet(
        f"{folder}/landed_receipts"
    )


def start_receipt_landing(
    receipts: DataFrame, folder: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Start the receipt landing and quarantine queries.

    Only exact duplicates are dropped, so corrections are kept. The state store holds a hash instead of the long note.
    """
    dedup_columns = [name for name in receipts.columns if name != "note"]
    hashed = receipts.filter("receipt_id is not null").withColumn(
        "note_digest", unhex(sha2("note", 256))
    )
    deduplicated = deduplicate_stream(hashed, [*dedup_columns, "note_digest"]).drop(
        "note_digest"
    )
    return [
        append_to_folder(deduplicated, f"{folder}/landed_receipts", trigger_interval),
        append_to_folder(
            receipts.filter("receipt_id is null"),
            f"{folder}/receipts_without_id",
            trigger_interval,
        ),
    ]


def stream_daily_receipts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain daily receipt totals per office and carrier. Late-arriving rows count toward their receipt date."""
    table = StoredTable(
        spark,
        f"{output or new_job_folder(spark, 'daily_receipts')}/daily_receipts",
        DAILY_KEY,
    )
    receipts = read_stream(spark, source, "receipt_detail")
    await_all(
        start_daily_receipts(
            receipts, Sources.from_folder(spark, source), table, trigger_interval
        )
    )
    return table.read()


def start_daily_receipts(
    receipts: DataFrame,
    src: Sources,
    table: StoredTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start upserting daily receipt totals into ``table``, which is keyed by ``DAILY_KEY``.

    Every row is counted and labeled as in the receipt model.
    """
    daily_totals = (
        with_payer(with_office(receipts, src), src)
        .groupBy(DAILY_KEY)
        .agg(
            count("*").alias("receipts"),
            cast_to_total_type(F.sum("amount")).alias("gross_revenue"),
            cast_to_total_type(F.sum("refund_amount")).alias("refund"),
        )
    )
    return upsert_into_table(daily_totals, table, trigger_interval)


def stream_bill_balances(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Update each bill's balance and status as payments are applied to it."""
    table = StoredTable(
        spark,
        f"{output or new_job_folder(spark, 'bill_balances')}/bill_balances",
        BILL_KEY,
    )
    applications = read_stream(spark, source, "receipt_subdetail")
    await_all(
        start_bill_balances(
            applications, Sources.from_folder(spark, source), table, trigger_interval
        )
    )
    return table.read()


def start_bill_balances(
    applications: DataFrame,
    src: Sources,
    table: StoredTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start upserting bill balances into ``table``.

    Billed and written-off amounts are computed once at startup, and each micro-batch reads only the key ranges
    containing its bills. The state store holds only the payment totals per bill.
    """
    amounts = (
        sum_billed_amounts(src)
        .join(sum_written_off_amounts(src), BILL_KEY, "left")
        .fillna(0, ["written_off"])
    )
    amounts_lookup = RangePartitionedTable(amounts, "tran_id")
    payments = applications.groupBy(col("srv_tran_id").alias("tran_id")).agg(
        count("*").alias("applications"),
        total(coalesce_zero("amount") - coalesce_zero("refund_amount")).alias("paid"),
    )

    def with_balance(updates: DataFrame) -> DataFrame:
        balance = cast_to_total_type(expr("billed - written_off - paid"))
        status = (
            when(balance > 0, "open").when(balance < 0, "credit").otherwise("settled")
        )
        updates = broadcast_if_small(updates)
        return updates.join(amounts_lookup.near(updates), BILL_KEY).select(
            "tran_id",
            "billed",
            "written_off",
            "applications",
            "paid",
            balance.alias("balance"),
            status.alias("status"),
        )

    return upsert_into_table(payments, table, trigger_interval, with_balance)
