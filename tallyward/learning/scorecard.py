"""Weight-of-evidence scorecard that models the log odds of an outcome as a sum of per-feature weights.

Fitting takes a single aggregation, and the model is a human-readable table that is applied with joins.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, log, when

from tallyward.functions.columns import ColumnLike, column, alias_columns
from tallyward.operators.joins import join_parent
from tallyward.session import checkpoint

# Intercept term: a constant feature whose weight is the overall log odds.
BASE = "base"


def fit_scorecard(
    df: DataFrame,
    features: Mapping[str, ColumnLike],
    label_col: str,
    prior_rows: int = 20,
) -> DataFrame:
    """Compute ``cases``, ``events`` and ``weight`` per ``feature`` and ``value``. Null is its own category.

    Event rates are smoothed with ``prior_rows`` pseudo-observations at the overall rate, which shrinks the weights of
    rare values toward zero.
    """
    feature_exprs = {BASE: lit("all")} | _cast_features_to_string(features)
    counts_df = checkpoint(
        df.select(label_col, *alias_columns(feature_exprs))
        .unpivot(label_col, list(feature_exprs), "feature", "value")
        .groupBy("feature", "value")
        .agg(count("*").alias("cases"), count_if(label_col).alias("events"))
    )
    is_base = col("feature") == BASE
    total_cases, total_events = counts_df.filter(is_base).select(
        "cases", "events"
    ).first() or (0, 0)
    base_rate = (total_events + 0.5) / (total_cases + 1)
    base_log_odds = _log_odds(lit(base_rate))
    value_log_odds = _log_odds(
        (col("events") + prior_rows * base_rate) / (col("cases") + prior_rows)
    )
    return counts_df.withColumn(
        "weight", when(is_base, base_log_odds).otherwise(value_log_odds - base_log_odds)
    )


def with_probability(
    df: DataFrame,
    scorecard_df: DataFrame,
    features: Mapping[str, ColumnLike],
    output_col: str,
) -> DataFrame:
    """Add the predicted probability as ``output_col``. Unseen values have zero weight; an empty scorecard gives 0.5."""
    [base_log_odds] = scorecard_df.filter(col("feature") == BASE).select(
        "weight"
    ).first() or [0.0]
    scored_df = df.withColumn("_log_odds", lit(base_log_odds))
    for feature, value in _cast_features_to_string(features).items():
        weights_df = scorecard_df.filter(col("feature") == feature).selectExpr(
            "value as _value", "weight as _weight"
        )
        joined_df = join_parent(
            scored_df.withColumn("_value", value),
            weights_df,
            ["_value"],
            nulls_match=True,
        )
        scored_df = joined_df.withColumn(
            "_log_odds", expr("_log_odds + coalesce(_weight, 0)")
        ).drop("_weight")
    return scored_df.selectExpr(
        *df.columns, f"1 / (1 + exp(-_log_odds)) as {output_col}"
    )


def _cast_features_to_string(features: Mapping[str, ColumnLike]) -> dict[str, Column]:
    return {name: column(value).cast("string") for name, value in features.items()}


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))
