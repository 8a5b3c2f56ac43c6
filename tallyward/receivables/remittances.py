"""Propose allocations of unapplied insurer remittances to open claims."""

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from tallyward.functions.flags import is_insurer_line, paid_by_insurer
from tallyward.functions.money import cast_to_total_type, coalesce_zero
from tallyward.models.entities import bills, payer_lines, with_bill
from tallyward.models.masters import with_party
from tallyward.models.payments import applications, get_unapplied_payments
from tallyward.models.receipts import with_payer
from tallyward.operators.allocation import allocate_oldest_first
from tallyward.operators.joins import join_parent, union_by_name
from tallyward.receivables.insurers import open_claims
from tallyward.session import checkpoint
from tallyward.sources import Source, Sources, open_sources
from tallyward.sources.schemas import PAYER_KEY

# Pools for matching receipts to claims, most specific first: name -> (join key, receipt filter).
MATCH_POOLS = {
    "patient": (["insurance_id", "patient_id"], "patient_id is not null"),
    "plan": (["insurance_id"], "patient_id is null"),
    "carrier": (["carrier_id"], "patient_id is null and insurance_id is null"),
}
SAME_CARRIER_CONDITION = "carrier_id is null or carrier_id <=> plan_carrier"
PROPOSAL_SCHEMA = """receipt_id bigint, tran_id bigint, sr_id bigint, line_id int, insurance_id bigint,
               proposed decimal(28,2), evidence string"""


def remittance_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match unapplied insurer receipts to the most likely open insurer lines and propose an amount for each.

    A receipt matches only lines with a service date on or before its own date, and only for the carrier, plan and
    patient it specifies. The first pass matches lines whose balance equals the unapplied amount; the second allocates
    oldest first. Each pass starts with the most specific pool and carries remainders over to the broader ones.
    ``evidence`` holds the pool ('patient', 'plan' or 'carrier'), suffixed with '_and_amount' for exact amount matches.
    A receipt's remainder is reported as 'unmatched', so its rows sum to its unapplied amount. No line is allocated
    more than its balance.
    """
    src = open_sources(spark, source)
    claims = checkpoint(
        _with_plan_carrier(
            with_bill(open_claims(src).filter("insurance_id is not null"), bills(src)),
            src,
        ).selectExpr(
            *PAYER_KEY,
            *("insurance_id", "plan_carrier as carrier_id", "patient_id"),
            *("service_from as day", "ins_balance as amount"),
        )
    )
    receipts = checkpoint(_get_unapplied_remittances(src, claims))
    matched = spark.range(0).select().to(StructType.fromDDL(PROPOSAL_SCHEMA))
    for match_on_amount, pool in product([True, False], MATCH_POOLS):
        remaining_receipts = _subtract_matched_amounts(
            receipts.filter("not contradictory"), matched, ["receipt_id"]
        )
        matched = union_by_name(
            [
                matched,
                *_match_within_pools(
                    remaining_receipts,
                    _subtract_matched_amounts(claims, matched, PAYER_KEY),
                    pool,
                    match_on_amount,
                ),
            ]
        )
    unmatched = _subtract_matched_amounts(receipts, matched, ["receipt_id"]).selectExpr(
        "receipt_id", "insurance_id", "amount as proposed", "'unmatched' as evidence"
    )
    return union_by_name([matched, unmatched])


def _get_unapplied_remittances(src: Sources, claims: DataFrame) -> DataFrame:
    """Return insurer receipts that have an unapplied amount, with the carrier the receipt model assigns, if any.

    A missing plan is inferred from the plans of the receipt's carrier: the one the receipt has paid the most toward,
    falling back to the one with the largest open balance for its patient. A receipt with only a carrier can match
    any of that carrier's plans. A receipt whose plan does not belong to its carrier is flagged ``contradictory``.
    """
    receipts = checkpoint(
        with_payer(get_unapplied_payments(src, paid_by_insurer()), src).selectExpr(
            *(
                "receipt_id",
                "insurance_id",
                "nullif(carrier_id, 0) as carrier_id",
                "patient_id",
            ),
            *("receipt_date as day", "credit as amount"),
        )
    )
    applied = join_parent(
        applications(src),
        receipts.select("receipt_id", "carrier_id"),
        ["receipt_id"],
        "inner",
    )
    insurer_lines = payer_lines(src, is_insurer_line() & isnotnull("insurance_id"))
    plan_by_receipt = _get_main_plan(
        _with_plan_carrier(
            join_parent(applied, insurer_lines, PAYER_KEY, "inner"), src
        ),
        ["receipt_id"],
    )
    # Rank each patient's claims twice: within their carrier, and under a null carrier for receipts without one.
    candidates = claims.withColumnRenamed("carrier_id", "plan_carrier")
    candidates = candidates.withColumn(
        "carrier_id", explode(array("plan_carrier", lit(None)))
    )
    plan_by_patient = _get_main_plan(
        candidates.filter("patient_id is not null"), ["patient_id", "carrier_id"]
    )
    inferred_plan = expr(
        "if(patient_id is null and carrier_id is not null, null, coalesce(paying_plan, main_plan))"
    )
    return (
        _with_plan_carrier(receipts, src)
        .withColumn(
            "contradictory",
            expr(f"insurance_id is not null and not ({SAME_CARRIER_CONDITION})"),
        )
        .join(
            plan_by_receipt.withColumnRenamed("main_plan", "paying_plan"),
            "receipt_id",
            "left",
        )
        .transform(
            join_parent, plan_by_patient, ["patient_id", "carrier_id"], nulls_match=True
        )
        .withColumn("insurance_id", coalesce("insurance_id", inferred_plan))
        .select(*receipts.columns, "contradictory")
    )


def _with_plan_carrier(df: DataFrame, src: Sources) -> DataFrame:
    return with_party(df, src, "plan", "insurance_id", plan_carrier="carrier_id")


def _get_main_plan(df: DataFrame, key: list[str]) -> DataFrame:
    plan_totals = (
        df.filter(SAME_CARRIER_CONDITION)
        .groupBy(*key, "insurance_id")
        .agg(F.sum("amount").alias("amount"))
    )
    return plan_totals.groupBy(key).agg(
        F.max(struct("amount", "insurance_id"))["insurance_id"].alias("main_plan")
    )


def _match_within_pools(
    receipts: DataFrame, claims: DataFrame, pool: str, match_on_amount: bool
) -> Iterator[DataFrame]:
    """Yield the proposed allocations for one pool type, or nothing if no claim shares a join key with a receipt."""
    pool_key, receipt_filter = MATCH_POOLS[pool]
    join_key = [*pool_key, "price"]
    amount_key = col("amount") if match_on_amount else lit(0)
    eligible_receipts = receipts.filter(receipt_filter).withColumn("price", amount_key)
    claims = claims.withColumns({"price": amount_key, "plan": col("insurance_id")})
    eligible_claims = checkpoint(
        join_parent(
            claims, eligible_receipts.select(join_key).distinct(), join_key, "left_semi"
        )
    )
    if not eligible_claims.isEmpty():
        allocations = allocate_oldest_first(
            eligible_receipts,
            eligible_claims,
            join_key,
            ["receipt_id"],
            [*PAYER_KEY, "plan"],
            pay_ahead=False,
        )
        evidence = f"'{pool}{'_and_amount' * match_on_amount}' as evidence"
        yield checkpoint(
            allocations.selectExpr(
                "receipt_id",
                *PAYER_KEY,
                "plan as insurance_id",
                "allocated as proposed",
                evidence,
            )
        )


def _subtract_matched_amounts(
    df: DataFrame, matched: DataFrame, key: list[str]
) -> DataFrame:
    matched_totals = matched.groupBy(key).agg(F.sum("proposed").alias("used"))
    remaining = cast_to_total_type(col("amount") - coalesce_zero("used"))
    return (
        df.join(matched_totals, key, "left")
        .withColumn("amount", remaining)
        .filter("amount > 0")
        .drop("used")
    )
