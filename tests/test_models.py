"""Evaluate the models on held-out data."""

import json
from datetime import date, timedelta
from decimal import Decimal
from math import log
from random import Random

import numpy as np
import pandas as pd
import pytest

from martwright.defaults import TRAINING_END
from martwright.models.challenger import fraud_probability_model
from martwright.models.forecast import daily_volume_forecast
from martwright.models.segments import customer_segments
from martwright.models.traits import PAYMENT_FEATURES, build_payment_features
from martwright.models.unusual import unusual_payments
from tests.support.compare import ask, assert_same_rows
from tests.support.tables import make_event, make_mart_row


@pytest.fixture
def bank_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def area_under_roc(scores: dict, labels: dict) -> float:
    assert scores.keys() == labels.keys()
    ranks = pd.Series(scores).rank()
    is_fraud = pd.Series(labels)
    num_frauds = is_fraud.sum()
    return (ranks[is_fraud].sum() - num_frauds * (num_frauds + 1) / 2) / (
        num_frauds * (len(labels) - num_frauds)
    )


def test_fraud_model_meets_holdout_auc_threshold_and_is_calibrated(
    spark, bank_dir, tmp_path
):
    scores = dict(
        fraud_probability_model(spark, bank_dir, model_dir=str(tmp_path)).collect()
    )
    labels = dict(
        ask(
            bank_dir,
            "SELECT lifecycle_id, is_fraud FROM payments WHERE received >= '2024-04-01'",
        )
    )
    [(training_fraud_rate,)] = ask(
        bank_dir,
        """
        SELECT avg(EXISTS (FROM fraud_claims c WHERE c.lifecycle_id = p.lifecycle_id
                           AND fraud_indicator AND c.ingest_ts < '2024-04-01')::INT)
        FROM payments p WHERE received < '2024-04-01'
        """,
    )
    auc = area_under_roc(scores, labels)
    assert auc >= 0.8
    assert 0.5 <= np.mean(list(scores.values())) / training_fraud_rate <= 2
    assert json.loads((tmp_path / "metrics.json").read_text())[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)
    assert (tmp_path / "model").is_dir()


def test_fraud_model_learns_synthetic_pattern_despite_nulls_and_unseen_categories(
    spark, inputs_of
):
    rng, events, labels = Random(1), [], {}
    for i in range(400):
        is_holdout, is_fraud = i >= 200, i % 10 == 0
        amount = (
            Decimal(rng.randint(4000, 9000))
            if is_fraud
            else rng.choice([Decimal(20), Decimal(-5), None])
        )
        channel = rng.choice(["mobile", None, "never seen" if is_holdout else "branch"])
        events.append(
            make_event(
                i,
                "2024-05-01" if is_holdout else "2024-01-01",
                amount=amount,
                channel_type=channel,
            )
        )
        labels[i] = is_fraud
    claims = [
        {
            "claim_id": i,
            "lifecycle_id": i,
            "fraud_indicator": labels[i],
            "ingest_ts": row["ingest_ts"],
        }
        for i, row in enumerate(events)
    ]
    scores = dict(
        fraud_probability_model(
            spark, inputs_of(event_store=events, fraud_claims=claims)
        ).collect()
    )
    assert area_under_roc(scores, {i: labels[i] for i in range(200, 400)}) == 1


def test_fraud_probability_is_zero_without_positive_labels(spark, inputs_of):
    inputs = inputs_of(
        event_store=[make_event(1, "2024-01-01"), make_event(2, "2024-05-01")]
    )
    assert_same_rows(fraud_probability_model(spark, inputs).collect(), [(2, 0.0)])


def test_fraud_model_rejects_empty_training_set(spark, inputs_of):
    with pytest.raises(ValueError, match="no payments before"):
        fraud_probability_model(
            spark, inputs_of(event_store=[make_event(1, "2024-05-01")])
        )


def test_future_events_do_not_leak_into_features(inputs_of):
    ids = {"customer_id": 1, "beneficiary_id": 2, "device_id": 3}
    past_events = [
        make_event(1, "2024-01-01", event_type="login", **ids),
        make_event(2, "2024-02-01", **ids),
    ]
    future_events = [
        make_event(3, "2024-02-01 00:00:01", event_type="beneficiary_added", **ids)
    ]
    before, after = (
        build_payment_features(inputs_of(event_store=events).read("event_store"))
        .select(*PAYMENT_FEATURES)
        .collect()
        for events in (past_events, past_events + future_events)
    )
    assert before == after


def test_forecast_outperforms_recent_mean_baseline(spark, bank_dir):
    daily_totals = ask(
        bank_dir,
        "SELECT entity, create_date, sum(count_of_payments) FROM kpi_rows GROUP BY ALL",
    )
    actual = {
        (entity, day): int(payments or 0) for entity, day, payments in daily_totals
    }
    forecasts = daily_volume_forecast(spark, bank_dir).collect()
    model_error = baseline_error = 0
    for entity, day, forecast in forecasts:
        baseline = np.mean(
            [
                actual.get((entity, date(2024, 5, 30) - timedelta(days=lag)), 0)
                for lag in range(28)
            ]
        )
        model_error += abs(forecast - actual.get((entity, day), 0))
        baseline_error += abs(baseline - actual.get((entity, day), 0))
    assert len(forecasts) == 4 * 28
    assert model_error <= 0.8 * baseline_error


def test_forecast_ignores_outliers_and_rows_after_cutoff(spark, inputs_of):
    days = [date(2023, 10, 1) + timedelta(days=offset) for offset in range(270)]
    outlier_days = [date(2024, 5, 29), date(2024, 5, 31)]
    rows = [
        make_mart_row(
            None, str(day), entity="steady", count_of_payments=10 * day.isoweekday()
        )
        for day in days
    ]
    rows += [
        make_mart_row(None, str(day), entity="steady", count_of_payments=5000)
        for day in outlier_days
    ]
    rows += [make_mart_row(None, "2024-06-01", entity="new")]
    expected = [
        ("steady", date(2024, 5, 31) + timedelta(days=n), 10.0 * ((n + 4) % 7 + 1))
        for n in range(28)
    ]
    assert_same_rows(
        daily_volume_forecast(spark, inputs_of(rule_mart=rows)).collect(), expected
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_converged(spark, data_root, scale):
    result = customer_segments(spark, str(data_root / scale)).toPandas()
    shares = result[["international_share", "digital_share"]]
    features = np.c_[np.log(result.payments), np.log1p(result.beneficiaries), shares]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(6))
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(6)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), result.segment]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.97
    assert assigned_sq_distances.sum() <= 0.45 * (features**2).sum()


def test_segments_recover_synthetic_clusters(spark, inputs_of):
    clusters = [
        (payment_class, channel)
        for payment_class in ("international", None)
        for channel in ("digital", "Digital")
    ]
    events = [
        make_event(
            i,
            "2024-01-01",
            customer_id=i,
            payment_class=payment_class,
            risk_channel=channel,
        )
        for i, (payment_class, channel) in enumerate(clusters * 10)
    ]
    result = customer_segments(
        spark, inputs_of(event_store=events * 2), segments=len(clusters)
    ).collect()
    assert len(
        {(row.customer_id % len(clusters), row.segment) for row in result}
    ) == len(clusters)
    assert {row.segment for row in result} == set(range(len(clusters)))


def test_identical_customers_share_one_segment(spark, inputs_of):
    inputs = inputs_of(
        event_store=[make_event(i, "2024-01-01", customer_id=i) for i in range(3)]
    )
    assert [row.segment for row in customer_segments(spark, inputs).collect()] == [
        0,
        0,
        0,
    ]


def test_anomaly_score_detects_fraud_without_labels(spark, bank_dir):
    scores = dict(
        unusual_payments(spark, bank_dir)
        .select("lifecycle_id", "unusual_score")
        .collect()
    )
    auc = area_under_roc(
        scores, dict(ask(bank_dir, "SELECT lifecycle_id, is_fraud FROM payments"))
    )
    assert auc >= 0.7


def test_anomaly_score_uses_per_customer_baseline(spark, inputs_of):
    small = [make_event(i, "2024-01-01", customer_id=1) for i in range(20)]
    large = [
        make_event(i, "2024-01-01", customer_id=2, amount=Decimal(9000))
        for i in range(20, 60)
    ]
    outlier = make_event(99, "2024-01-01", customer_id=1, amount=Decimal(9000))
    result = unusual_payments(spark, inputs_of(event_store=[*small, *large, outlier]))
    top_anomaly_df = result.where("unusual_rank = 1").select(
        "lifecycle_id", "main_reason"
    )
    assert_same_rows(top_anomaly_df.collect(), [(99, "amount_size")])


def test_unseen_category_does_not_collide_with_known_category(spark, inputs_of):
    known = [
        make_event(i, "2024-01-01", customer_id=1, channel_type="mobile")
        for i in range(50)
    ]
    unseen = make_event(99, "2024-01-01", customer_id=1, channel_type="kiosk_9712")
    result = unusual_payments(spark, inputs_of(event_store=[*known, unseen])).where(
        "unusual_rank = 1"
    )
    assert_same_rows(
        result.select("lifecycle_id", "main_reason").collect(), [(99, "channel_type")]
    )
