"""Peer-based anomaly detection on provider billing, used to select audit candidates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from tallyward.functions.columns import alias_columns, sums
from tallyward.functions.flags import is_adjustment_bill
from tallyward.functions.money import coalesce_zero, safe_divide, sum_columns
from tallyward.models.entities import bills, build_coded_lines, payer_lines, with_bill
from tallyward.models.masters import with_employee
from tallyward.operators.joins import join_parent
from tallyward.session import checkpoint
from tallyward.sources import Source, Sources, open_sources
from tallyward.sources.schemas import LINE_KEY

# Line-level signals: units billed and the fraction of the charge written off.
LINE_SIGNALS = {
    "quantity": "double(coalesce(billing_qty, 1))",
    "write_off": "least(greatest(double(coalesce(adjusted_amt, 0)) / double(amount), 0), 1)",
}
SIGNALS = ["procedure_mix", *LINE_SIGNALS]

# Interquartile range of the standard normal distribution.
NORMAL_IQR = 1.349


def provider_anomaly_scores(
    spark: SparkSession, source: Source, threshold: float = 3.5, min_lines: int = 30
) -> DataFrame:
    """Compute z-scores for each provider's procedure mix, quantities and write-offs relative to their peers.

    Lines are attributed to the performing provider, falling back to the billing provider. Quantities and write-offs
    use a two-sided comparison with other providers on the same procedures. ``score`` is the strongest of the three
    signals and ``main_signal`` is its name. ``audit`` flags providers with a score of at least ``threshold`` and at
    least ``min_lines`` lines.
    """
    src = open_sources(spark, source)
    z_scores_df = _adjust_for_overdispersion(
        checkpoint(_compute_z_scores(checkpoint(_aggregate_provider_procedures(src))))
    )
    scores = {"procedure_mix": col("procedure_mix")} | {
        name: F.abs(name) for name in LINE_SIGNALS
    }
    top_signal = greatest(
        *(
            struct(alias_columns({"score": z, "signal": lit(name)}))
            for name, z in scores.items()
        )
    )
    return with_employee(z_scores_df, src, "provider_id", "provider").select(
        "provider_id",
        "provider",
        "line_count",
        "charges",
        *(col(name).alias(f"{name}_z") for name in SIGNALS),
        top_signal["score"].alias("score"),
        top_signal["signal"].alias("main_signal"),
        ((top_signal["score"] >= threshold) & (col("line_count") >= min_lines)).alias(
            "audit"
        ),
    )


def _aggregate_provider_procedures(src: Sources) -> DataFrame:
    """Compute the bill count and each signal's sum and sum of squares per provider and procedure.

    Lines on the same bill are not independent observations, so signals are first averaged per bill and procedure.
    """
    write_offs_df = (
        payer_lines(src, col("adjusted_amt") != 0)
        .groupBy(LINE_KEY)
        .agg(*sums("adjusted_amt"))
    )
    lines_df = build_coded_lines(src, col("amount") > 0).join(
        write_offs_df, LINE_KEY, "left"
    )
    group_keys = ["provider_id", "lookup_code"]
    per_bill_df = (
        with_bill(lines_df, bills(src, ~is_adjustment_bill()))
        .withColumn("provider_id", coalesce("perf_provider_id", "doctor_id"))
        .dropna(subset=group_keys)
        .groupBy(*group_keys, "tran_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("amount").alias("charges"),
            *(F.expr(f"avg({expr}) as {name}") for name, expr in LINE_SIGNALS.items()),
        )
    )
    return per_bill_df.groupBy(group_keys).agg(
        count("*").alias("bills"),
        *sums("line_count", "charges", *LINE_SIGNALS),
        *(F.expr(f"sum(pow({name}, 2)) as {name}_squares") for name in LINE_SIGNALS),
    )


def _compute_z_scores(stats_df: DataFrame) -> DataFrame:
    """Compute each signal's z-score per provider, using the standard error for the provider's bill count."""
    moment_cols = stats_df.drop(
        "provider_id", "lookup_code", "line_count", "charges"
    ).columns
    procedures_df = stats_df.groupBy("lookup_code").agg(
        *(F.sum(name).alias(f"all_{name}") for name in moment_cols)
    )
    return (
        join_parent(stats_df, procedures_df, ["lookup_code"], "inner")
        .withColumn("peer_bills", F.expr("nullif(all_bills - bills, 0)"))
        .groupBy("provider_id")
        .agg(
            *sums("line_count"),
            *sum_columns("charges"),
            _procedure_mix_z_score(procedures_df).alias("procedure_mix"),
            *(_mean_z_score(name).alias(name) for name in LINE_SIGNALS),
        )
    )


def _procedure_mix_z_score(procedures_df: DataFrame) -> Column:
    """Return an aggregate z-score of Pearson's chi-squared against the overall mix (exact multinomial variance)."""
    num_codes, total_bills, reciprocal_sum = (
        procedures_df.selectExpr("count(*)", "sum(all_bills)", "sum(1 / all_bills)")
        .fillna(0)
        .first()
    )
    provider_bills = F.sum("bills")
    chi_squared = (
        F.expr("sum(pow(bills, 2) / all_bills)") * total_bills / provider_bills
        - provider_bills
    )
    variance = (
        2 * (num_codes - 1)
        + (total_bills * reciprocal_sum - num_codes**2 - 2 * num_codes + 2)
        / provider_bills
    )
    return _z_score(chi_squared - (num_codes - 1), variance)


def _mean_z_score(signal: str) -> Column:
    """Return an aggregate z-score against the peer mean for the same procedures, skipping those with no peer bills."""
    deviation = F.expr(
        f"sum({signal} - bills * (all_{signal} - {signal}) / peer_bills)"
    )
    variance_sql = (
        f"all_{signal}_squares / all_bills - pow(all_{signal} / all_bills, 2)"
    )
    return _z_score(
        deviation, F.expr(f"sum(({variance_sql}) * bills * all_bills / peer_bills)")
    )


def _z_score(deviation: Column, variance: Column) -> Column:
    return coalesce_zero(when(variance > 1e-9, safe_divide(deviation, sqrt(variance))))


def _adjust_for_overdispersion(z_scores_df: DataFrame) -> DataFrame:
    """Center each signal on its median and divide by its IQR-based standard deviation, floored at 1.

    Even legitimate providers vary more than sampling error alone would explain.
    """
    quartiles = z_scores_df.approxQuantile(SIGNALS, [0.25, 0.5, 0.75], 1e-4)
    for name, (q1, median, q3) in zip(SIGNALS, filter(None, quartiles)):
        z_scores_df = z_scores_df.withColumn(
            name, (col(name) - median) / max((q3 - q1) / NORMAL_IQR, 1)
        )
    return z_scores_df
