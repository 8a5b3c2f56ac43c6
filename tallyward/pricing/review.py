"""Select charges for review: price outliers, audit samples and co-occurring procedures."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, collect_set, explode, lit, when

from tallyward.functions.money import cast_to_total_type, safe_divide
from tallyward.models.entities import (
    bill_lines,
    build_coded_lines,
    get_known_procedure_lines,
)
from tallyward.operators.cooccurrence import count_cooccurrences
from tallyward.operators.joins import broadcast_if_small, join_parent
from tallyward.operators.quantiles import MEDIAN, exact_quantiles
from tallyward.operators.running import running_sum
from tallyward.session import checkpoint
from tallyward.sources import Source, open_sources
from tallyward.sources.schemas import BILL_KEY, LINE_KEY


def charge_outliers(
    spark: SparkSession, source: Source, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Return lines whose unit price is more than ``factor`` times above or below their procedure's exact median."""
    src = open_sources(spark, source)
    lines = checkpoint(
        build_coded_lines(src, col("billing_amt") > 0)
        .filter("lookup_code is not null")
        .select(*LINE_KEY, "lookup_code", "billing_amt")
    )
    medians = exact_quantiles(
        lines, ["lookup_code"], "billing_amt", size="code_lines", median_price=MEDIAN
    )
    baseline_prices = broadcast_if_small(medians.filter(col("code_lines") >= min_lines))
    price = col("billing_amt")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        join_parent(lines, baseline_prices, ["lookup_code"], "inner")
        .select(
            *lines.columns, "median_price", "code_lines", direction.alias("direction")
        )
        .filter("direction is not null")
    )


def audit_sample(
    spark: SparkSession,
    source: Source,
    start: Decimal = Decimal("1234.56"),
    interval: Decimal = Decimal("5000.00"),
) -> DataFrame:
    """Return a monetary-unit sample: the lines where the running total of charges reaches a selection point.

    Points occur at ``start`` and every ``interval`` after it, so a line's selection probability grows with its amount.
    """
    population = bill_lines(open_sources(spark, source), col("amount") > 0).select(
        *LINE_KEY, "amount"
    )

    def count_selection_points(amount: Column) -> Column:
        return when(
            amount >= start, call_function("div", amount - start, lit(interval)) + 1
        ).otherwise(0)

    running_total = cast_to_total_type("running_total")
    hits = count_selection_points(running_total) - count_selection_points(
        running_total - col("amount")
    )
    return (
        running_sum(population, [], LINE_KEY, running_total="amount")
        .withColumns({"running_total": running_total, "hits": hits})
        .filter("hits > 0")
    )


def procedure_pairs(
    spark: SparkSession, source: Source, min_bills: int = 3
) -> DataFrame:
    """Return procedure pairs billed together, with their lift: the ratio of observed to expected co-occurrence."""
    src = open_sources(spark, source)
    # A basket contains only distinct known procedures, so its size is bounded by the procedure list.
    baskets = checkpoint(
        get_known_procedure_lines(src)
        .groupBy(BILL_KEY)
        .agg(collect_set("lookup_code").alias("codes"))
    )
    bill_count = baskets.count()
    frequencies = baskets.select(explode("codes").alias("code")).groupBy("code").count()
    frequency_product = col("bills_a").cast("double") * col("bills_b")
    return (
        count_cooccurrences(baskets, "codes")
        .toDF("code_a", "code_b", "pair_bills")
        .filter(col("pair_bills") >= min_bills)
        .transform(join_parent, frequencies.toDF("code_a", "bills_a"), ["code_a"])
        .transform(join_parent, frequencies.toDF("code_b", "bills_b"), ["code_b"])
        .withColumn(
            "lift",
            safe_divide(col("pair_bills") * float(bill_count), frequency_product),
        )
    )
