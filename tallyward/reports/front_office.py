"""Front office reports on daily receipts and bill entry."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff

from tallyward.functions.dates import month_start, to_utc_date
from tallyward.functions.flags import is_adjustment_receipt
from tallyward.functions.money import cast_to_total_type, total
from tallyward.models.entities import bills
from tallyward.models.masters import with_creator
from tallyward.models.receipts import with_office
from tallyward.sources import Source, open_sources

# Maps each cash sheet column to its payment type code.
PAYMENT_TYPES = {
    "cash": "C",
    "card": "D",
    "transfer": "E",
    "cheque": "K",
    "adjustments": "A",
}


def daily_cash_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Report each office's daily receipts by payment method, with refunds and a month-to-date total.

    Every dated receipt row is counted, as in the receipt model. Adjustments are reported but excluded from net cash.
    """
    src = open_sources(spark, source)
    payment_type = col("payment_type")
    is_cash = ~is_adjustment_receipt()
    is_other = payment_type.isNull() | ~payment_type.isin(*PAYMENT_TYPES.values())
    refunds = total("refund_amount", is_cash)
    month_to_date_window = Window.partitionBy(
        "office_id", month_start("receipt_date")
    ).orderBy("receipt_date")
    return (
        with_office(src["receipt_detail"].filter("receipt_date is not null"), src)
        .groupBy("receipt_date", "office_id")
        .agg(
            count("*").alias("receipts"),
            *(
                total("amount", payment_type == code).alias(name)
                for name, code in PAYMENT_TYPES.items()
            ),
            total("amount", is_other).alias("other"),
            refunds.alias("refunds"),
            cast_to_total_type(total("amount", is_cash) - refunds).alias("net_cash"),
        )
        .withColumn(
            "month_to_date",
            cast_to_total_type(F.sum("net_cash").over(month_to_date_window)),
        )
    )


def charge_entry_lag(
    spark: SparkSession, source: Source, late_after_days: int = 10
) -> DataFrame:
    """Report the lag in days between service and bill entry, by clerk and entry month."""
    src = open_sources(spark, source)
    entry_date = to_utc_date("bill_created_date")
    lag_days = datediff(entry_date, "service_from")
    metrics = {
        "bills": count("*"),
        "late_bills": count_if(lag_days > late_after_days),
        "early_bills": count_if(lag_days < 0),
        "mean_lag": avg(lag_days),
        "max_lag": F.max(lag_days),
    }
    clerk_metrics = (
        bills(src, F.expr("service_from is not null and created_date is not null"))
        .groupBy(
            col("bill_createdby_id").alias("createdby_id"),
            month_start(entry_date).alias("month"),
        )
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    labeled_metrics = with_creator(
        clerk_metrics, src, "createdby_id", "bill_created_by"
    )
    return labeled_metrics.select("createdby_id", "month", "bill_created_by", *metrics)
