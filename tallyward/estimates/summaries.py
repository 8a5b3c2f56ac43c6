"""Distinct counts, percentiles and frequent combinations, using partial aggregation before the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from tallyward.functions.dates import month_start
from tallyward.functions.flags import is_insurer_line
from tallyward.functions.money import coalesce_zero
from tallyward.models.entities import build_coded_lines
from tallyward.operators.joins import join_parent
from tallyward.operators.subtotals import aggregate_with_subtotals
from tallyward.session import checkpoint
from tallyward.sources import Source, open_sources
from tallyward.sources.schemas import LINE_KEY

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_patients(
    spark: SparkSession, source: Source, precision_bits: int = 13
) -> DataFrame:
    """Count bills and estimate distinct patients and visits by office and month (level 0), office (1) and overall (2).

    Monthly HyperLogLog sketches are merged for each rollup. The standard error is 1.04 / sqrt(2 ** precision_bits).
    """
    distinct_cols = {"patients": "patient_id", "visits": "ref_id"}
    monthly_sketches_df = (
        open_sources(spark, source)["billing_header"]
        .filter("office_id is not null and service_from is not null")
        .groupBy("office_id", month_start("service_from").alias("month"))
        .agg(
            count("*").alias("bills"),
            *(
                hll_sketch_agg(column, precision_bits).alias(name)
                for name, column in distinct_cols.items()
            ),
        )
    )
    return aggregate_with_subtotals(
        monthly_sketches_df,
        {0: ["office_id", "month"], 1: ["office_id"], 2: []},
        coalesce_zero(F.sum("bills")).alias("bills"),
        *(
            coalesce_zero(hll_sketch_estimate(hll_union_agg(name))).alias(name)
            for name in distinct_cols
        ),
    )


def approx_payment_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 1000
) -> DataFrame:
    """Estimate the p50, p90 and p99 insurer payment per line for each procedure.

    Each estimate is an observed payment, with a rank error of at most the line count divided by ``accuracy``.
    """
    estimates = percentile_approx(
        "total_ins_paid", list(PERCENTILES.values()), accuracy
    )
    return (
        build_coded_lines(open_sources(spark, source), col("total_ins_paid") > 0)
        .filter("lookup_code is not null")
        .groupBy("lookup_code")
        .agg(
            count("*").alias("line_count"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def approx_frequent_claims(
    spark: SparkSession, source: Source, min_share: float = 0.0015
) -> DataFrame:
    """Find the (plan, procedure) pairs that each account for at least ``min_share`` of all claims.

    The pairs have low cardinality relative to the claims, so exact partial counts are as compact as a sketch.
    """
    src = open_sources(spark, source)
    insurer_lines_df = src["billing_subdetail"].filter(
        is_insurer_line() & col("insurance_id").isNotNull()
    )
    counts_df = checkpoint(
        join_parent(
            insurer_lines_df,
            build_coded_lines(src).filter("lookup_code is not null"),
            LINE_KEY,
            "inner",
        )
        .groupBy("insurance_id", "lookup_code")
        .agg(count("*").alias("claims"))
    )
    total_claims = counts_df.agg(F.sum("claims")).first()[0]
    return counts_df.withColumn(
        "total_claims", lit(total_claims).cast("bigint")
    ).filter(col("claims") >= col("total_claims") * min_share)
