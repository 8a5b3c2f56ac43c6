"""Tests for matching unapplied insurer payments to claims: hand-computed cases and invariants."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tallyward.definitions import build_definition_query
from tallyward.models.entities import payer_lines
from tallyward.models.payments import applications
from tallyward.receivables.remittances import remittance_matching
from tallyward.session import checkpoint
from tallyward.sources import Sources
from tallyward.sources.schemas import LINE_KEY, PAYER_KEY
from tests.support.clinic import Clinic
from tests.support.compare import to_multiset, run_sql

# Each query returns the proposals that violate a rule.
RULE_VIOLATION_QUERIES = {
    "the rows of a receipt add up to its unapplied sum": """
        FROM receipts
        FULL JOIN (SELECT receipt_id, sum(proposed) AS used FROM proposals GROUP BY ALL) USING (receipt_id)
        WHERE unapplied IS DISTINCT FROM used
    """,
    "only open lines are paid, and at most their balance": """
        SELECT tran_id, sr_id FROM proposals LEFT JOIN claims USING (tran_id, sr_id, line_id, insurance_id)
        WHERE evidence <> 'unmatched' GROUP BY ALL HAVING sum(proposed) > coalesce(max(ins_balance), 0)
    """,
    "plan, patient and date fit the receipt": """
        FROM proposals p JOIN receipts r USING (receipt_id) JOIN billing_header b USING (tran_id)
        WHERE proposed <= 0 OR p.insurance_id <> r.insurance_id OR service_from > receipt_date
           OR r.patient_id IS NOT NULL AND r.patient_id IS DISTINCT FROM b.patient_id
    """,
    "a carrier pays only for its own plans": """
        FROM proposals p JOIN receipts r USING (receipt_id)
        LEFT JOIN party_master plan ON kind = 'plan' AND srno = p.insurance_id
        WHERE evidence <> 'unmatched' AND ins_type = 'C' AND insurance_carrier_id <> 0
          AND plan.carrier_id IS DISTINCT FROM insurance_carrier_id
    """,
}


def test_matches_exact_amounts_first_then_oldest_lines(spark, folder_of):
    clinic = Clinic()
    claims = [
        (1, 1, 1, 50),
        (2, 1, 2, 30),
        (3, 1, 3, 40),
        (4, 1, 9, 500),
        (5, 2, 1, 20),
        (6, 2, 2, 77),
        (7, 3, 3, 25),
    ]
    for tran_id, patient_id, month, balance in claims:
        clinic.bill(tran_id, patient_id=patient_id, service_from=date(2024, month, 1))
        clinic.line(is_pending=1, ins_balance=balance, resp_party_id=7).payer(
            1, ins_srid=7, insurance_id=1
        )
    clinic.receipt(1, paid_by="I", insurance_id=1, patient_id=1, unapply_amount=30)
    clinic.receipt(2, paid_by="I", patient_id=1, unapply_amount=100)
    clinic.receipt(3, paid_by="I", insurance_id=1, unapply_amount=77)
    clinic.receipt(4, paid_by="I", unapply_amount=40, refund_amount=5).applied(10)
    clinic.receipt(5, paid_by="I", insurance_id=2, unapply_amount=50)
    clinic.receipt(6, paid_by="P", patient_id=1, unapply_amount=50)

    proposals = remittance_matching(spark, folder_of(clinic.tables))

    assert sorted(
        to_multiset(
            proposals.select("receipt_id", "evidence", "tran_id", "proposed")
        ).elements()
    ) == [
        (1, "patient_and_amount", 2, 30),
        (2, "patient", 1, 50),
        (2, "patient", 3, 40),
        (2, "unmatched", None, 10),
        (3, "plan_and_amount", 6, 77),
        (4, "plan", 5, 20),
        (4, "plan", 7, 15),
        (5, "unmatched", None, 50),
    ]


def test_remaining_balance_carries_over_to_broader_match_tiers_within_carrier(
    spark, folder_of
):
    clinic = Clinic().add("party_master", kind="plan", srno=5, carrier_id=6)
    for tran_id, plan_id, balance in [(1, 1, 500), (2, 5, 900)]:
        clinic.bill(tran_id).line(is_pending=1, ins_balance=balance, resp_party_id=7)
        clinic.payer(1, ins_srid=7, insurance_id=plan_id)
    carrier_fields = {"paid_by": "I", "ins_type": "C", "insurance_carrier_id": 2}
    clinic.receipt(1, **carrier_fields, patient_id=1, unapply_amount=1)
    clinic.receipt(2, paid_by="I", ins_type="P", insurance_id=1, unapply_amount=400)
    clinic.receipt(3, **carrier_fields, unapply_amount=900)
    clinic.receipt(4, **carrier_fields, insurance_id=5, unapply_amount=900)

    proposals = remittance_matching(spark, folder_of(clinic.tables))

    assert sorted(
        to_multiset(
            proposals.select("receipt_id", "evidence", "tran_id", "proposed")
        ).elements()
    ) == [
        (1, "patient", 1, 1),
        (2, "plan", 1, 400),
        (3, "carrier", 1, 99),
        (3, "unmatched", None, 801),
        (4, "unmatched", None, 900),
    ]


def test_recovers_held_out_payment_applications(spark, samples):
    src = Sources.from_folder(spark, str(samples / "sf0.1"))
    # Synthetic holdout: unapply one in fifty insurer payments and reopen the lines they paid.
    receipts = src["receipt_detail"]
    subdetails = src["receipt_subdetail"]
    lines = src["billing_detail"]
    sampled_receipts = receipts.filter(
        "paid_by = 'I' and payment_type <> 'A' and pmod(hash(receipt_id), 50) = 0"
    )
    ground_truth = checkpoint(
        applications(src)
        .filter("line_id = 1 and amount > 0")
        .join(sampled_receipts, "receipt_id", "left_semi")
        .join(payer_lines(src), PAYER_KEY)
    )
    unapplied_totals = ground_truth.groupBy("receipt_id").agg(
        F.sum("amount").alias("freed")
    )
    reopened_lines = ground_truth.groupBy(LINE_KEY).agg(
        F.sum("amount").alias("owed"), F.max("ins_srid").alias("policy")
    )
    column_overrides = {
        "is_pending": "int(sign(owed))",
        "ins_balance": "owed",
        "resp_party_id": "policy",
    }
    holdout_src = src.with_tables(
        receipt_subdetail=subdetails.join(
            unapplied_totals.selectExpr("receipt_id as tran_id"), "tran_id", "left_anti"
        ),
        receipt_detail=receipts.join(unapplied_totals, "receipt_id").withColumn(
            "unapply_amount", col("freed")
        ),
        billing_detail=lines.join(reopened_lines, LINE_KEY, "left").withColumns(
            {
                name: coalesce(F.expr(expr), name)
                for name, expr in column_overrides.items()
            }
        ),
    )

    proposed = to_multiset(
        remittance_matching(spark, holdout_src)
        .select("receipt_id", *PAYER_KEY)
        .dropna()
    ).keys()

    expected = to_multiset(ground_truth.select("receipt_id", *PAYER_KEY)).keys()
    precision = len(proposed & expected) / len(proposed)
    recall = len(proposed & expected) / len(expected)
    assert precision > 0.5 and recall > 0.4


@pytest.fixture(scope="module")
def messy_proposals(spark, messy):
    return remittance_matching(spark, messy).toArrow()


@pytest.mark.parametrize("rule", RULE_VIOLATION_QUERIES)
def test_invariants_hold_on_messy_tables(messy, messy_proposals, rule):
    violations_query = f"""
        WITH claims AS ({build_definition_query("open_claims")}),
        receipts AS (
            SELECT *, coalesce(unapply_amount, 0) - coalesce(refund_amount, 0) AS unapplied
            FROM ({build_definition_query("current_receipts")}) WHERE paid_by = 'I' AND payment_type <> 'A' AND unapplied > 0
        )
        {RULE_VIOLATION_QUERIES[rule]}
    """

    assert messy_proposals["tran_id"].null_count < len(messy_proposals)
    assert run_sql(messy, violations_query, proposals=messy_proposals).to_pylist() == []
