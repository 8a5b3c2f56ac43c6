"""Test approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallyward.definitions import build_definition_query
from tallyward.estimates import summaries
from tests.support.compare import assert_same_rows, to_multiset, run_sql


@pytest.fixture(params=["messy", "sample"])
def folder(request, messy, samples) -> str:
    return messy if request.param == "messy" else str(samples / "sf0.1")


def test_distinct_counts_are_within_three_percent(spark, folder):
    exact_sql = """
        SELECT office_id, date_trunc('month', service_from)::DATE AS month, count(*) AS bills,
               count(DISTINCT patient_id) AS patients, count(DISTINCT ref_id) AS visits
        FROM billing_header WHERE office_id IS NOT NULL AND service_from IS NOT NULL GROUP BY ROLLUP (1, 2)
    """
    expected_by_key = {
        (row["office_id"], row["month"]): row
        for row in run_sql(folder, exact_sql).to_pylist()
    }

    estimates = summaries.approx_distinct_patients(spark, folder).collect()

    assert len(estimates) == len(expected_by_key)
    for row in estimates:
        expected = expected_by_key[row.office_id, row.month]
        assert (row.level, row.bills) == (
            [row.office_id, row.month].count(None),
            expected["bills"],
        )
        assert [row.patients, row.visits] == pytest.approx(
            [expected["patients"], expected["visits"]], rel=0.03
        )


def test_percentiles_are_observed_payments_within_rank_tolerance(spark, folder):
    exact_sql = f"""
        SELECT lookup_code, list(total_ins_paid ORDER BY total_ins_paid) AS payments FROM ({build_definition_query("bill_lines")})
        WHERE total_ins_paid > 0 AND lookup_code IS NOT NULL GROUP BY ALL
    """
    payments_by_code = {
        row["lookup_code"]: row["payments"]
        for row in run_sql(folder, exact_sql).to_pylist()
    }

    estimates = summaries.approx_payment_percentiles(spark, folder).collect()

    assert {row.lookup_code: row.line_count for row in estimates} == {
        code: len(amounts) for code, amounts in payments_by_code.items()
    }
    for row in estimates:
        payments = payments_by_code[row.lookup_code]
        tolerance = 0.002 * row.line_count + 1
        for name, quantile in summaries.PERCENTILES.items():
            min_rank = bisect_left(payments, row[name]) + 1
            max_rank = bisect_right(payments, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.line_count
                <= max_rank + tolerance
            )


def test_frequent_claims_match_exact_counts_above_support_threshold(spark, folder):
    exact_sql = f"""
        SELECT insurance_id, lookup_code, count(*) AS claims, (sum(claims) OVER ())::BIGINT AS total_claims
        FROM billing_subdetail JOIN ({build_definition_query("bill_lines")}) USING (tran_id, sr_id)
        WHERE line_id <> -1 AND insurance_id IS NOT NULL AND lookup_code IS NOT NULL
        GROUP BY 1, 2 QUALIFY claims >= 0.0015 * total_claims
    """

    assert_same_rows(
        summaries.approx_frequent_claims(spark, folder).toArrow(),
        run_sql(folder, exact_sql),
    )


def test_estimates_handle_empty_input(spark, folder_of):
    assert to_multiset(summaries.approx_distinct_patients(spark, folder_of({}))) == {
        (2, None, None, 0, 0, 0): 1
    }
    assert summaries.approx_frequent_claims(spark, folder_of({})).isEmpty()
