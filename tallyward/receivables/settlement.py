"""Group bills that must be reconciled together because they share receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr

from tallyward.functions.money import total, sum_columns
from tallyward.models.payments import applications
from tallyward.operators.components import connected_components, with_hub
from tallyward.operators.joins import join_parent
from tallyward.session import checkpoint
from tallyward.sources import Source, open_sources


def settlement_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each paid bill to a settlement group, a connected component of bills linked by shared receipts.

    The group ID is its minimum bill ID. Each receipt is counted only at its lowest bill ID to avoid double counting.
    """
    src = open_sources(spark, source)
    edges = (
        applications(src)
        .filter("tran_id is not null")
        .groupBy("receipt_id", col("tran_id").alias("bill_id"))
        .agg(*sum_columns("amount"))
    )
    edges = checkpoint(with_hub(edges, "bill_id", ["receipt_id"]))
    components = connected_components(edges.select("bill_id", "hub")).withColumnRenamed(
        "node", "bill_id"
    )
    members = (
        edges.groupBy("bill_id")
        .agg(count_if(expr("bill_id = hub")).alias("receipts"), *sum_columns("amount"))
        .join(components, "bill_id", "left")
        .withColumn("group_id", coalesce("component", "bill_id"))
    )
    group_totals = members.groupBy("group_id").agg(
        count("*").alias("group_bills"),
        F.sum("receipts").alias("group_receipts"),
        total("amount").alias("group_amount"),
    )
    return join_parent(
        members.select("bill_id", "group_id"), group_totals, ["group_id"], "inner"
    )
