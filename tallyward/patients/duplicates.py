"""Detect likely duplicate patient accounts, which inflate patient counts and split balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyward.functions.text import normalize_text
from tallyward.operators.components import connected_components, with_hub
from tallyward.operators.joins import join_parent, union_by_name
from tallyward.sources import Source, open_sources

# Accounts are linked if they match on every column of any one of these keys.
MATCH_KEYS = (["patient_no"], ["lastname", "firstname"])


def duplicate_patient_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each account to a ``person_id``: the minimum account id transitively linked by patient number or name.

    Matching ignores case and surrounding spaces. Null and blank values never match.
    """
    patients = open_sources(spark, source)["patient_master"].withColumnRenamed(
        "id", "patient_id"
    )

    def build_edges(match_key: list[str]) -> DataFrame:
        normalized = patients.select(
            "patient_id", *(normalize_text(name).alias(name) for name in match_key)
        ).dropna()
        return with_hub(normalized, "patient_id", match_key).select("patient_id", "hub")

    components = connected_components(union_by_name(map(build_edges, MATCH_KEYS))).toDF(
        "patient_id", "person_id"
    )
    account_counts = components.groupBy("person_id").agg(count("*").alias("accounts"))
    return patients.join(
        join_parent(components, account_counts, ["person_id"], "inner"),
        "patient_id",
        "left",
    ).selectExpr(
        "patient_id",
        "coalesce(person_id, patient_id) as person_id",
        "coalesce(accounts, 1) as accounts",
    )
