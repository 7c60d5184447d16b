from decimal import Decimal

from martwright.investigations import behaviour, networks, takeovers
from martwright.plans.events import BENEFICIARY_ADDED, LOGIN
from tests.support.tables import claim, make_event


def make_transfer(
    lifecycle_id: int, time: str, payer: int, payee: int, amount: int = 10
) -> dict:
    return make_event(
        lifecycle_id,
        time,
        customer_id=payer,
        beneficiary_id=payee,
        amount=Decimal(amount),
    )


def test_customer_velocity(rows_of):
    events = [
        make_transfer(n, f"2024-03-01 {time}", 7, 8)
        for n, time in enumerate(("10:00", "11:00", "11:00"))
    ]
    expected = {
        (0, 7, 1, 1, 10, None),
        (1, 7, 2, 3, 30, 3_600_000),
        (2, 7, 2, 3, 30, 3_600_000),
    }
    assert rows_of(behaviour.customer_velocity, event_store=events) == expected


def test_pass_through_accounts(rows_of):
    inbound = [
        make_transfer(amount, "2024-03-01", amount, 7, amount)
        for amount in (79, 80, 100, 101)
    ]
    outbound = [
        make_transfer(1, "2024-03-02", 7, 8, 80),
        make_transfer(2, "2024-03-01", 7, 8, 79),
    ]
    assert rows_of(behaviour.pass_through_accounts, event_store=inbound + outbound) == {
        (7, 4, 2, 2, 86_400_000)
    }


def test_duplicate_payments(rows_of):
    events = [make_transfer(day, f"2024-03-0{day}", 7, 8) for day in (1, 2, 4)]
    declined = make_transfer(3, "2024-03-03", 7, 8) | {"outcome_decision": "decline"}
    expected = {(2, 7, 8, "USD", 10, 1, 86_400_000)}
    assert (
        rows_of(behaviour.duplicate_payments, event_store=[*events, declined])
        == expected
    )


def test_resubmission_chains(rows_of):
    events = [
        make_event(n, "2024-03-01", parent_lifecycle_id=parent)
        for n, parent in enumerate((None, 0, 1, 99, 4))
    ]
    expected = {
        (1, 0, 1, "complete"),
        (2, 0, 2, "complete"),
        (3, 3, 0, "broken"),
        (4, None, None, "loop"),
    }
    assert rows_of(networks.resubmission_chains, event_store=events) == expected


def test_shared_device_rings(rows_of):
    device_uses = enumerate([(1, 4), (2, 4), (2, 5), (3, 5), (3, 6), (4, 1)])
    events = [
        make_event(n, "2024-03-01", customer_id=customer, device_id=device)
        for n, (customer, device) in device_uses
    ]
    actual = rows_of(
        networks.shared_device_rings,
        event_store=events,
        fraud_claims=[claim(4), claim(5)],
    )
    assert actual == {(customer, 1, 3, 3, 1) for customer in (1, 2, 3)}


def test_fraud_money_hops(rows_of):
    hops = [
        ("03-01", 1, 2),
        ("03-04", 2, 3),
        ("03-05", 3, 2),
        ("03-01", 2, 8),
        ("03-09", 2, 9),
    ]
    events = [
        make_transfer(lifecycle_id, f"2024-{day}", *parties)
        for lifecycle_id, (day, *parties) in enumerate(hops)
    ]
    expected = {(2, 1, "2024-03-01", 2), (3, 2, "2024-03-04", 1)}
    assert (
        rows_of(networks.fraud_money_hops, event_store=events, fraud_claims=[claim(0)])
        == expected
    )


def test_takeover_sequences(rows_of):
    def make_sequence(
        customer: int, device_first_seen_at: str, beneficiary_added_at: str
    ) -> list[dict]:
        ids = {"customer_id": customer, "device_id": 5, "beneficiary_id": 8}
        return [
            make_event(
                None,
                device_first_seen_at,
                event_type=LOGIN,
                outcome_decision="pass",
                **ids,
            ),
            make_event(
                None,
                "2024-03-02 09:00",
                event_type="LOGIN",
                outcome_decision="Pass",
                **ids,
            ),
            make_event(None, beneficiary_added_at, event_type=BENEFICIARY_ADDED, **ids),
            make_event(customer, "2024-03-02 10:00", **ids),
        ]

    failed_logins = [
        (-1, "01 09:59"),
        (-2, "01 10:00"),
        (-3, "01 08:00"),
        (-3, "02 08:00"),
        (-3, "02 10:00"),
    ]
    events = [
        *make_sequence(1, "2024-03-01 10:00", "2024-03-02 10:00"),
        *make_sequence(2, "2024-03-01 09:59", "2024-03-02 10:00"),
        *make_sequence(3, "2024-03-01 10:00", "2024-03-02 10:01"),
        *(
            make_event(
                None,
                f"2024-03-{time}",
                event_id=event_id,
                customer_id=1,
                event_type=LOGIN,
                outcome_decision="fail",
            )
            for event_id, time in failed_logins
        ),
    ]
    assert rows_of(
        takeovers.takeover_sequences, event_store=events * 2, fraud_claims=[claim(1)]
    ) == {
        (
            1,
            1,
            5,
            8,
            "2024-03-02 10:00",
            "2024-03-02 09:00",
            "2024-03-02 10:00",
            2,
            True,
        )
    }
