"""Test the machine learning jobs for holdout accuracy, target leakage and edge case handling."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyward import year_end
from tallyward.learning.claims import fit_payment_rates
from tallyward.learning.providers import provider_anomaly_scores
from tallyward.learning.segments import patient_segments
from tallyward.sources import Sources
from tests.support.clinic import Clinic
from tests.support.compare import assert_same_rows, to_multiset, run_sql

SCORED_LINES_SQL = """
    SELECT DISTINCT tran_id, sr_id, amount, if(is_pending = 0, total_ins_paid, NULL) AS actual, actual = 0 AS denied
    FROM billing_detail JOIN billing_header USING (tran_id) JOIN billing_subdetail USING (tran_id, sr_id)
    WHERE amount > 0 AND line_id = 1 AND service_from {} DATE '2024-07-01'
"""
PROFILES_SQL = """
    SELECT patient_id, count(DISTINCT tran_id) AS bills, coalesce(sum(amount), 0) AS billed,
           coalesce(sum(total_patient_paid), 0) AS paid, coalesce(sum(total_patient_writeoff), 0) AS written_off,
           coalesce(sum(pat_balance), 0) AS owed
    FROM (SELECT DISTINCT * FROM billing_detail)
    JOIN (SELECT DISTINCT * FROM billing_header) USING (tran_id)
    JOIN patient_master ON id = patient_id
    GROUP BY ALL
"""


@pytest.fixture(scope="module")
def sample(samples) -> str:
    return str(samples / "sf0.01")


def test_expected_payments_outperform_flat_rate_baseline(spark, sample):
    history_pdf = run_sql(sample, SCORED_LINES_SQL.format("<")).drop_null().to_pandas()
    flat_rate = float(history_pdf.actual.sum() / history_pdf.amount.sum())

    holdout_pdf = (
        year_end.expected_insurer_payment(spark, sample)
        .toArrow()
        .drop_null()
        .to_pandas()
        .astype(float)
    )

    baseline_mae = (holdout_pdf.amount * flat_rate - holdout_pdf.actual).abs().mean()
    assert (
        holdout_pdf.predicted - holdout_pdf.actual
    ).abs().mean() < 0.7 * baseline_mae


@pytest.mark.parametrize(
    ("job", "guess", "in_range"),
    [
        (year_end.denial_risk, "risk", "risk > 0 and risk < 1"),
        (
            year_end.expected_insurer_payment,
            "predicted",
            "predicted between 0 and amount",
        ),
    ],
)
def test_scores_every_recent_line_without_target_leakage(
    spark, messy, job, guess, in_range
):
    expected = run_sql(messy, SCORED_LINES_SQL.format(">="))
    src = Sources.from_folder(spark, messy)
    is_unscored = ~col("tran_id").isin(expected["tran_id"].to_pylist())
    lines_df = src["billing_detail"]
    outcome_cols = [
        name
        for name in lines_df.columns
        if name.startswith(("total_", "resp_", "is_", "pat_", "ins_balance"))
    ]
    masked_df = lines_df.withColumns(
        {name: when(is_unscored, col(name)) for name in outcome_cols}
    )

    scores_df = job(spark, src)
    masked_scores_df = job(spark, src.with_tables(billing_detail=masked_df))

    in_range_df = scores_df.where(in_range).drop(guess)
    assert_same_rows(in_range_df.toArrow(), expected.select(in_range_df.columns))
    assert to_multiset(
        masked_scores_df.select("tran_id", "sr_id", guess)
    ) == to_multiset(scores_df.select("tran_id", "sr_id", guess))


def test_scores_claims_without_training_data(spark, folder_of):
    folder = folder_of(
        Clinic().bill(1, service_from=date(2024, 7, 1)).line().payer(1).tables
    )

    assert to_multiset(year_end.denial_risk(spark, folder)) == {(1, 1, 0.5, None): 1}
    assert to_multiset(year_end.expected_insurer_payment(spark, folder)) == {
        (1, 1, 100, 0.0, None): 1
    }


def test_cash_forecast_outperforms_recent_mean_baseline(spark, samples):
    folder = str(samples / "sf0.1")
    baseline_sql = """
        SELECT office_id, sum(amount) / 56 AS mean FROM receipt_detail
        WHERE payment_type <> 'A' AND DATE '2024-12-03' - receipt_date BETWEEN 0 AND 55 GROUP BY ALL
    """
    metrics_sql = f"""
        SELECT count(*) AS days, avg(abs(forecast - actual)) / avg(abs(coalesce(mean, 0) - actual)) AS relative
        FROM forecasts LEFT JOIN ({baseline_sql}) USING (office_id)
    """

    [metrics] = run_sql(
        folder, metrics_sql, forecasts=year_end.cash_forecast(spark, folder).toArrow()
    ).to_pylist()

    assert metrics["days"] == 30 * 28 and metrics["relative"] < 0.8


def test_cash_forecast_reproduces_weekly_seasonality_without_lookahead(
    spark, folder_of
):
    clinic = Clinic().add("party_master", kind="office", srno=2)
    last_monday = date(2024, 12, 2)
    for week in range(5):
        monday = last_monday - timedelta(weeks=week)
        clinic.receipt(None, office_id=1, receipt_date=monday, amount=300)
        clinic.receipt(
            None, office_id=1, receipt_date=monday + timedelta(days=1), amount=100
        )
        clinic.receipt(
            None, office_id=1, receipt_date=monday, amount=999, payment_type="A"
        )
    clinic.receipt(
        None, office_id=2, receipt_date=date(2024, 12, 4), amount=50
    ).receipt(None, office_id=2)

    rows = year_end.cash_forecast(spark, folder_of(clinic.tables)).collect()

    assert len(rows) == 2 * 28
    assert [
        (row.office_id, row.forecast_date.day, row.actual) for row in rows if row.actual
    ] == [(2, 4, 50)]
    for row in rows:
        assert row.forecast == {(1, 0): 300, (1, 1): 100}.get(
            (row.office_id, row.forecast_date.weekday()), 0
        )


def test_cash_forecast_learns_from_old_and_sparse_history(spark, folder_of):
    clinic = Clinic().add("party_master", kind="office", srno=2)
    for age in range(400):
        clinic.receipt(
            None,
            office_id=1,
            receipt_date=date(2024, 6, 1) - timedelta(days=age),
            amount=100,
        )
    for age in range(0, 100, 4):
        clinic.receipt(
            None,
            office_id=2,
            receipt_date=date(2024, 11, 22) - timedelta(weeks=age),
            amount=10_000,
        )

    totals = dict(
        year_end.cash_forecast(spark, folder_of(clinic.tables))
        .groupBy("office_id")
        .sum("forecast")
        .collect()
    )

    assert 0.3 * 2800 < totals[1] < 0.6 * 2800 and totals[2] == pytest.approx(
        10_000, rel=0.05
    )


def test_payment_rate_is_not_capped_when_payment_exceeds_fee(spark):
    lines_sql = "select true as has_fee, false as has_second_insurer, 1 as insurance_id, 70.01 as actual, 10D as allowed"

    assert fit_payment_rates(spark.sql(lines_sql)).first().rate == pytest.approx(7.001)


def test_patient_segments_are_compact_and_ordered_by_billed_amount(spark, sample):
    patients_pdf = patient_segments(spark, sample).toArrow().to_pandas()

    log_features = np.log1p(
        patients_pdf[["billed", "bills", "paid", "written_off", "owed"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = features.groupby(patients_pdf.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.billed.is_monotonic_increasing
    )
    assert (sq_distances.argmin(axis=1) == patients_pdf.segment).mean() >= 0.97
    assert (
        sq_distances[np.arange(len(patients_pdf)), patients_pdf.segment].sum()
        <= 0.45 * (features**2).to_numpy().sum()
    )


def test_patient_profiles_match_sql_on_messy_data(spark, messy):
    assert_same_rows(
        patient_segments(spark, messy).drop("segment").toArrow(),
        run_sql(messy, PROFILES_SQL),
    )


def test_handles_fewer_patients_than_segments(spark, folder_of):
    assert to_multiset(
        patient_segments(spark, folder_of(Clinic().bill(1).line().tables))
    ) == {(1, 1, 100, 0, 0, 0, 0): 1}
    assert patient_segments(spark, folder_of({})).isEmpty()


def test_detects_injected_provider_anomalies_and_reports_main_signal(spark, samples):
    src = Sources.from_folder(spark, str(samples / "sf0.1"))
    providers_df = (
        src["billing_header"].select("tran_id", "perf_provider_id").distinct()
    )

    def override_columns(table: str, **column_exprs: str):
        df = src[table].join(providers_df, "tran_id", "left")
        return df.withColumns(
            {name: F.expr(expr) for name, expr in column_exprs.items()}
        ).to(src[table].schema)

    # Inject synthetic anomalies: provider 11 inflates quantities, 12 overuses one procedure, and 13 has no write-offs.
    anomalous_src = src.with_tables(
        billing_detail=override_columns(
            "billing_detail",
            billing_qty="if(perf_provider_id = 11, billing_qty + 1, billing_qty)",
            billing_id="if(perf_provider_id = 12 and sr_id = 1, '001073', billing_id)",
        ),
        billing_subdetail=override_columns(
            "billing_subdetail",
            adjusted_amt="if(perf_provider_id = 13, 0, adjusted_amt)",
        ),
    )

    scores = sorted(
        provider_anomaly_scores(spark, anomalous_src).collect(),
        key=lambda row: -row.score,
    )

    top_signals = {row.provider_id: row.main_signal for row in scores[:3]}
    assert top_signals == {11: "quantity", 12: "procedure_mix", 13: "write_off"}
    assert all(row.audit for row in scores[:3]) and sum(
        row.audit for row in scores
    ) < 0.05 * len(scores)


def test_provider_without_peers_is_not_flagged(spark, folder_of):
    scores_df = provider_anomaly_scores(
        spark, folder_of(Clinic().bill(1, doctor_id=1).line(billing_qty=None).tables)
    )

    assert to_multiset(
        scores_df.select("provider", "line_count", "score", "audit")
    ) == {("Lund, Kim", 1, 0.0, False): 1}
    assert provider_anomaly_scores(spark, folder_of({})).isEmpty()
