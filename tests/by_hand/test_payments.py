from decimal import Decimal

from martwright.plans.events import (
    BENEFICIARY_ADDED,
    CHALLENGE,
    INITIATION,
    REVIEW,
    SETTLEMENT,
)
from martwright.reports import checks, lifecycles, payments
from tests.support.tables import make_auth, claim, make_event, make_profile, rate


def test_payments_in_usd(rows_of):
    gbp_fields = {"sender_transaction_currency": "GBP", "amount": Decimal("-0.02")}
    events = [
        make_event(1, "2024-03-09", **gbp_fields),
        make_event(2, "2024-02-29", **gbp_fields),
    ]
    rates = [
        rate("GBP", "2024-03-01", "1.25"),
        rate("GBP", "2024-03-05", None),
        rate("GBP", "2024-03-10", "2"),
    ]
    assert rows_of(
        payments.payments_in_usd, event_store=events, exchange_rates=rates * 2
    ) == {
        (1, "2024-03-09", "GBP", -0.02, "2024-03-01", 1.25, -0.03),
        (2, "2024-02-29", "GBP", -0.02, None, None, None),
    }


def test_payment_profile_as_of(rows_of):
    events = [
        make_event(
            n, f"2024-0{n}-01", customer_id=7, portfolio="retail", country_code="GB"
        )
        for n in (1, 2, 3)
    ]
    changes = [
        make_profile(7, "2024-02-01", change_id=1, portfolio="affluent"),
        make_profile(7, "2024-02-01", change_id=2, portfolio="private"),
        make_profile(
            7, "2024-02-02", change_id=3, portfolio="private", is_deleted=True
        ),
    ]
    assert rows_of(
        payments.payment_profile_as_of, event_store=events, customer_profiles=changes
    ) == {
        (1, None, "retail", None, "GB"),
        (2, 2, "private", None, "GB"),
        (3, None, "retail", None, "GB"),
    }


def test_new_beneficiary_flags(rows_of):
    party_ids = {"customer_id": 7, "beneficiary_id": 8}
    events = [
        make_event(2, "2024-03-01 10:00", **party_ids),
        make_event(9, "2024-03-01 10:01", event_type=BENEFICIARY_ADDED, **party_ids),
        make_event(1, "2024-03-01 10:02", **party_ids),
        make_event(3, "2024-03-01", customer_id=7),
    ]
    expected = {(2, "Y", 0, None), (1, "N", 1, 60_000), (3, None, None, None)}
    assert rows_of(payments.new_beneficiary_flags, event_store=events) == expected


def test_daily_decision_kpis(rows_of):
    decisions = enumerate(
        [("APPROVE", 100), ("review", 500), ("decline", -1), ("approve ", None)]
    )
    events = [
        make_event(
            n, "2024-03-01", customer_id=7, outcome_decision=outcome, risk_score=score
        )
        for n, (outcome, score) in decisions
    ]
    expected = {("2024-03-01", None, None, 4, 1, 1, 1, 1, 1, 0.5, 300)}
    assert rows_of(payments.daily_decision_kpis, event_store=events * 2) == expected


def test_lifecycle_current_state(rows_of):
    first = make_event(1, "2024-03-01", event_id=2, outcome_decision="Review")
    last = make_event(
        1, "2024-03-02", event_id=1, event_type=SETTLEMENT.upper(), amount=None
    )
    expected = {(1, 1, SETTLEMENT, "2024-03-02", "Review", 10, 2, "2024-03-01")}
    assert (
        rows_of(lifecycles.lifecycle_current_state, event_store=[first, last, last])
        == expected
    )


def test_lifecycle_stage_extracts(rows_of):
    events = [
        make_event(1, "2024-03-01", event_id=0, outcome_decision="Review"),
        make_event(1, "2024-03-02", event_type=REVIEW, outcome_decision="DECLINE"),
        make_event(1, "2024-07-01", event_type=REVIEW, outcome_decision="approve"),
        make_event(1, "2024-03-03", event_type=SETTLEMENT),
        make_event(2, "2024-02-28"),
    ]
    expected = {(1, 0, "review", None, "decline", "decline", "2024-03-03", True)}
    assert rows_of(lifecycles.lifecycle_stage_extracts, event_store=events) == expected


def test_lifecycle_transitions(rows_of):
    initiations = [make_event(n, "2024-03-01") for n in (1, 2, 3, 4)]
    settlements = [
        make_event(n, f"2024-03-01 00:00:0{n}", event_type=SETTLEMENT) for n in (1, 2)
    ]
    assert rows_of(
        lifecycles.lifecycle_transitions, event_store=initiations + settlements * 2
    ) == {
        (INITIATION, SETTLEMENT, 2, 2, 0.5, 1.5),
        (INITIATION, None, 2, 2, 0.5, None),
        (SETTLEMENT, None, 2, 2, 1, None),
    }


def test_payment_amendments(rows_of):
    amended = [
        make_event(1, "2024-03-01"),
        make_event(1, "2024-03-04", amount=Decimal(11), outcome_decision="Review"),
    ]
    expected = {(1, "2024-03-01", "2024-03-04", True, False, None, "review")}
    assert (
        rows_of(
            lifecycles.payment_amendments,
            event_store=[*amended, *[make_event(2, "2024-03-01")] * 2],
        )
        == expected
    )


def test_settlement_times_count_every_payment_and_every_settlement(rows_of):
    starts = {1: "2023-10-05", 2: "2023-10-05", 3: "2023-10-31", 4: "2024-06-30"}
    ends = {1: "2023-10-05 00:01", 2: "2023-10-05 00:05", 4: "2024-07-02"}
    events = [
        *(make_event(*start) for start in starts.items()),
        *(make_event(*end, event_type=SETTLEMENT) for end in ends.items()),
    ]
    undated_event = make_event(5, "2024-03-01", event_received_at=None)
    assert rows_of(
        lifecycles.settlement_times, event_store=[*events, undated_event]
    ) == {
        ("2023-10-01", None, 3, 2, 60, 300),
        ("2024-06-01", None, 1, 1, 172_800, 172_800),
        (None, None, 1, 0, None, None),
    }


def test_challenge_effectiveness_counts_every_payment_and_every_challenge(rows_of):
    attempts = [
        (1, "2023-10-05", "fail"),
        (1, "2023-10-06", "PASS"),
        (2, "2023-10-05", "fail"),
        (4, "2024-07-02", "pass"),
    ]
    challenges = [
        make_event(n, time, event_type=CHALLENGE, outcome_decision=outcome)
        for n, time, outcome in attempts
    ]
    events = [
        *(make_event(n, "2023-10-05") for n in (1, 2, 3)),
        make_event(4, "2024-06-30"),
        *challenges,
    ]
    assert rows_of(
        checks.challenge_effectiveness,
        event_store=events,
        fraud_claims=map(claim, (1, 1, 2, 3)),
    ) == {
        ("2023-10-01", None, 3, 2, 1, 0.5, 2, 1),
        ("2024-06-01", None, 1, 1, 1, 1, 0, 0),
    }


def test_analyst_auth_outcomes(rows_of):
    auths = [
        make_auth(lifecycle_id, loss, analyst_id=7)
        for lifecycle_id, loss in ((1, 9), (1, -2), (2, None), (None, 1))
    ]
    actual = rows_of(
        checks.analyst_auth_outcomes,
        manual_auths=auths,
        fraud_claims=[claim(1), claim(1)],
    )
    assert actual == {(7, 4, 2, 1, 8, 0.5)}
