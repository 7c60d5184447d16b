from martwright.reports import alerts, fraud, rules, scores
from tests.support.tables import (
    make_alert_update,
    at,
    make_auth,
    claim,
    make_event,
    rate,
)

TRIGGERED_RULES = [["a", "b", "a"], ["a", "b", "c"], ["a", None], ["c"], None]
RULE_INPUTS = {
    "event_store": [
        make_event(n, "2024-03-01", triggered_rules=triggered)
        for n, triggered in enumerate(TRIGGERED_RULES)
    ],
    "fraud_claims": [claim(0), claim(3), claim(4), claim(1, fraud_indicator=False)],
}


def test_monthly_fraud_rate(rows_of):
    events = [
        *(make_event(lifecycle_id, "2024-03-09") for lifecycle_id in range(4)),
        make_event(4, "2024-03-09", amount=None),
    ]
    tables = {
        "fraud_claims": map(claim, (0, 0, 4)),
        "exchange_rates": [rate("USD", "2024-01-01", "1")],
    }
    expected = {("2024-03-01", None, None, 5, 2, 1, 40, 10, 2500)}
    assert rows_of(fraud.monthly_fraud_rate, event_store=events, **tables) == expected


def test_detection_effectiveness(rows_of):
    assert rows_of(
        fraud.detection_effectiveness,
        event_store=[
            make_event(lifecycle_id, "2024-03-09") for lifecycle_id in range(5)
        ],
        alert_updates=[
            make_alert_update(1, "2024-03-09", "open", lifecycle_id=lifecycle_id)
            for lifecycle_id in (0, 0, 1, 2)
        ],
        fraud_claims=[claim(0), claim(3), claim(3), claim(3, fraud_indicator=None)],
    ) == {("2024-03-01", None, 1, 2, 1, 1, 0.5, 2, 10)}


def test_fraud_claim_development(rows_of):
    claims = [
        claim(1, "2024-03-01"),
        claim(1, "2024-06-30"),
        claim(2, "2024-06-01"),
        claim(2, "2024-07-01"),
    ]
    events = [make_event(1, "2024-04-09"), make_event(2, "2024-04-30")]
    actual = rows_of(
        fraud.fraud_claim_development, event_store=events, fraud_claims=claims
    )
    assert len(actual) == 45 and actual > {
        ("2024-04-01", 0, 1, 5, 5, 1),
        ("2024-04-01", 1, 0, 0, 5, 1),
        ("2024-04-01", 2, 2, 10, 15, 2),
    }


def test_top_fraud_beneficiaries(rows_of):
    events = [
        make_event(n, "2024-03-09", customer_id=7, beneficiary_id=min(n, 24))
        for n in range(26)
    ]
    assert rows_of(
        fraud.top_fraud_beneficiaries,
        event_store=events,
        fraud_claims=map(claim, range(26)),
    ) == {
        ("2024-03-01", 1, 24, 2, 1, 10),
        *(
            ("2024-03-01", beneficiary + 2, beneficiary, 1, 1, 5)
            for beneficiary in range(19)
        ),
    }


def test_manual_auth_losses(rows_of):
    auths = [
        make_auth(1, loss, authorised_at=at("2024-03-09")) for loss in (9, -2, 0, None)
    ]
    events = [
        make_event(1, "2024-03-01", entity="Old"),
        make_event(1, "2024-03-02", entity="A"),
    ]
    assert rows_of(
        fraud.manual_auth_losses,
        event_store=events,
        manual_auths=[*auths, make_auth(None, None)],
    ) == {
        ("2024-03-01", "A", None, None, 4, 1, 3, 7, 2),
        (None, None, None, None, 1, 0, 0, 0, 0),
    }


def test_rule_performance(rows_of):
    assert rows_of(rules.rule_performance, **RULE_INPUTS) == {
        ("a", 3, 1, 1, 0, 0.3333, 0.3333),
        ("b", 2, 1, 0, 0, 0.5, 0.3333),
        ("c", 2, 1, 1, 1, 0.5, 0.3333),
    }


def test_rule_combinations(rows_of):
    assert rows_of(rules.rule_combinations, **RULE_INPUTS) == {("a,b", 2, 2, 1, 0.5)}


def test_rule_greedy_cover(rows_of):
    assert rows_of(rules.rule_greedy_cover, **RULE_INPUTS) == {
        (1, "b", 1, 1, 0.3333),
        (2, "c", 1, 0, 0.6667),
    }


def test_score_threshold_curve(rows_of):
    events = [
        make_event(n, "2024-03-01", risk_score=score)
        for n, score in enumerate((900, 900, 0, 0, -1))
    ]
    assert rows_of(
        scores.score_threshold_curve,
        event_store=events,
        fraud_claims=[claim(0), claim(4)],
    ) == {
        (900, 2, 1, 0.5, 1, 0.3333),
        (0, 4, 1, 0.25, 1, 1),
    }


def test_score_drift(rows_of):
    samples = [
        ("2023-12-31", "app", 99),
        ("2024-01-01", "app", 100),
        ("2024-02-01", "app", 0),
        ("2024-02-01", "web", 0),
    ]
    events = [
        make_event(n, day, channel_type=channel, risk_score=score)
        for n, (day, channel, score) in enumerate(samples)
    ]
    # Two bins swap proportions (1.5 / 6 and 0.5 / 6), giving a population stability index of ln(3) / 3.
    assert rows_of(scores.score_drift, event_store=events) == {
        ("app", "2024-01-01", 1, 1, 0.3662),
        ("app", "2024-02-01", 1, 1, 0),
        ("web", "2024-02-01", 1, 0, None),
    }


def test_alert_handling_times(rows_of):
    updates = [
        *(
            make_alert_update(alert_id, "2024-03-31 23:59", "open", queue_name="Q")
            for alert_id in (1, 2, 3)
        ),
        make_alert_update(1, "2024-04-01 00:00", "closed", final_decision="block"),
        make_alert_update(2, "2024-04-01 00:04", "closed"),
        make_alert_update(2, "2024-04-02", "open"),
        make_alert_update(2, "2024-04-03", "closed", final_decision="block"),
    ]
    assert rows_of(alerts.alert_handling_times, alert_updates=updates * 2) == {
        ("2024-03-01", "Q", 3, 2, 1, 1, 60, 300)
    }


def test_alert_backlog_daily(rows_of):
    transitions = [
        ("06-28", "open", "Q"),
        ("06-30", "escalated", "R"),
        ("07-01", "closed", "R"),
        ("07-03", "open", None),
    ]
    updates = [
        make_alert_update(1, f"2024-{day} 12:00", status, queue_name=queue)
        for day, status, queue in transitions
    ]
    assert rows_of(alerts.alert_backlog_daily, alert_updates=updates) == {
        ("2024-06-28", "Q", 1, 0),
        ("2024-06-29", "Q", 1, 1),
        ("2024-06-30", "R", 1, 2),
        ("2024-07-03", None, 1, 5),
    }
