"""Daily cash receipts forecast per office."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, floor, lit, sequence, weekday

from tallyward.functions.dates import utc_today
from tallyward.functions.flags import is_payment_receipt
from tallyward.functions.money import total
from tallyward.models.masters import get_parties
from tallyward.session import checkpoint
from tallyward.sources import Source, open_sources


def cash_forecast(
    spark: SparkSession,
    source: Source,
    first_day: date | None = None,
    days: int = 28,
    half_life_weeks: float = 26.0,
) -> DataFrame:
    """Return forecast and actual daily receipts per office for ``days`` days from ``first_day`` (default: today).

    The forecast is the office's exponentially weighted mean for that weekday over all weeks since its first receipt,
    including weeks with no receipts. Weights halve every ``half_life_weeks`` weeks.
    """
    src = open_sources(spark, source)
    first_day = first_day or utc_today()
    last_day = first_day + timedelta(days=days - 1)
    daily_df = checkpoint(
        src["receipt_detail"]
        .filter(is_payment_receipt() & (col("receipt_date") <= last_day))
        .groupBy("office_id", col("receipt_date").alias("day"))
        .agg(total("amount").alias("actual"))
    )
    return (
        get_parties(src, "office")
        .select(
            col("srno").alias("office_id"),
            explode(sequence(lit(first_day), lit(last_day))).alias("day"),
        )
        .withColumn("weekday", weekday("day"))
        .join(
            _forecast_by_weekday(daily_df, first_day, 0.5 ** (1 / half_life_weeks)),
            ["office_id", "weekday"],
            "left",
        )
        .join(daily_df, ["office_id", "day"], "left")
        .fillna(0, ["forecast", "actual"])
        .selectExpr("office_id", "day as forecast_date", "forecast", "actual")
    )


def _forecast_by_weekday(
    daily_df: DataFrame, first_day: date, decay: float
) -> DataFrame:
    """Compute ``forecast`` per office and weekday as a weighted mean with a weekly ``decay`` factor."""
    age_weeks = floor((datediff(lit(first_day), "day") - 1) / 7)
    total_weight = (
        1 - F.pow(lit(decay), F.max("age").over(Window.partitionBy("office_id")) + 1)
    ) / (1 - decay)
    return (
        daily_df.filter((col("day") < first_day) & (col("actual") > 0))
        .groupBy("office_id", weekday("day").alias("weekday"))
        .agg(
            F.sum(F.pow(lit(decay), age_weeks) * col("actual")).alias("weighted"),
            F.max(age_weeks).alias("age"),
        )
        .select(
            "office_id",
            "weekday",
            F.round(col("weighted") / total_weight, 2).alias("forecast"),
        )
    )
