"""Patient segmentation by amounts billed, paid, owed and written off."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tallyward.functions.money import total, sum_columns
from tallyward.models.entities import bill_lines, bills
from tallyward.models.patients import accounts
from tallyward.session import checkpoint
from tallyward.sources import Source, Sources, open_sources
from tallyward.sources.schemas import BILL_KEY

# Maps each patient profile amount to the bill line column it is summed from.
PROFILE_AMOUNTS = {
    "billed": "amount",
    "paid": "total_patient_paid",
    "written_off": "total_patient_writeoff",
    "owed": "pat_balance",
}


def patient_segments(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each billed patient's totals and k-means ``segment``. Segments are numbered by ascending billed amount."""
    profiles_df = checkpoint(build_patient_profiles(open_sources(spark, source)))
    feature_cols = [*PROFILE_AMOUNTS, "bills"]
    feature_vector = _standardized_log_features(profiles_df, feature_cols)
    if feature_vector is None:
        return profiles_df.withColumn("segment", lit(0))
    features_df = profiles_df.withColumn("features", feature_vector)
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)
    billed_by_cluster = [
        centroid[feature_cols.index("billed")] for centroid in model.clusterCenters()
    ]
    sorted_cluster_ids = sorted(
        range(len(billed_by_cluster)), key=billed_by_cluster.__getitem__
    )
    segment = array_position(lit(sorted_cluster_ids), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles_df.columns, segment.cast("int").alias("segment")
    )


def build_patient_profiles(src: Sources) -> DataFrame:
    """Compute the bill count and line totals for each known patient, excluding bills with no lines."""
    per_bill_df = (
        bill_lines(src)
        .groupBy(BILL_KEY)
        .agg(*(total(col).alias(name) for name, col in PROFILE_AMOUNTS.items()))
    )
    return (
        per_bill_df.join(bills(src), BILL_KEY)
        .groupBy("patient_id")
        .agg(count("*").alias("bills"), *sum_columns(*PROFILE_AMOUNTS))
        .join(accounts(src).select("patient_id"), "patient_id")
    )


def _standardized_log_features(df: DataFrame, feature_cols: list[str]) -> Column | None:
    """Return a vector of log-transformed, standardized features, or None if all features are constant.

    The log transform prevents a few large accounts from each forming their own cluster.
    """
    log_cols = [log1p(greatest(name, lit(0))) for name in feature_cols]
    stats = df.select(
        [array(avg(col), F.round(stddev_pop(col), 9)) for col in log_cols]
    ).first()
    if not any(stddev for _, stddev in stats):
        return None
    scaled_cols = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
    return array_to_vector(array(scaled_cols))
