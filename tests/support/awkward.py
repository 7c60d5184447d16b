"""Generators for small random tables with many nulls, ties, duplicates, hot keys and boundary timestamps.

All data is synthetic, including the corrupted messages.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from martwright.functions.times import epoch_ms
from martwright.sources.schemas import EVENT_STORE, RULE_MART, TEXT

BOUNDARIES = [
    datetime.fromisoformat(text)
    for text in (
        "2023-10-01",
        "2023-11-05 01:00",
        "2024-01-01",
        "2024-02-01",
        "2024-02-29",
        "2024-03-03",
        "2024-03-10 02:00",
        "2024-04-01",
        "2024-06-01",
        "2024-06-28",
        "2024-07-01",
        "2024-07-02",
        "2024-07-04",
    )
]
SPANS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 0, 1, 10, 20, 60, 120, 1440, 2880, 4320)
]
JITTERS = [
    timedelta(microseconds=micros) for micros in (0, 0, 0, 0, -1000, -1, 1, 1000)
]
DELAYS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 0, 0, 0, -1, 1, 60, 1440, 120 * 1440)
]

EVENT_TYPES = [
    *["transfer_initiation"] * 8,
    "Transfer_Initiation",
    "transfer_initiation ",
    "step_up_challenge",
    "TRANSFER_REVIEW",
    "transfer_settlement",
    "transfer_cancellation",
    "beneficiary_added",
    "login",
]
OUTCOMES = [
    "approve",
    "approve",
    "APPROVE",
    "review",
    "decline",
    "Decline",
    "decline ",
    "pass",
]
CURRENCIES = ["USD", "USD", "USD", "USD", "GBP", "gbp", "XTS"]
AMOUNTS = [
    Decimal(text)
    for text in (
        "0",
        "-0.05",
        "0.01",
        "79.99",
        "80",
        "100",
        "100",
        "125",
        "9999999999999999.99",
    )
]
TEXTS = ["north", "north", "south", "North", "", " padded ", 'a,"b"\nc', "Żółć/=%"]
RULES = ["A", "B", "C", "a", "Z", "É"]

NUM_LIFECYCLES = 500
NUM_CUSTOMERS = 40


class EdgeCaseRandom(Random):
    def maybe(self, value, null_rate: float = 0.06):
        return None if self.random() < null_rate else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def key(self, num_keys: int) -> int | None:
        """Return a random nullable key, skewed towards key 1."""
        return self.maybe(1 if self.random() < 0.3 else self.randint(1, num_keys))

    def time(self, lifecycle_id: int | None = None) -> datetime:
        """Return a timestamp near a boundary, usually the same boundary for a given lifecycle."""
        is_clustered = lifecycle_id is not None and self.random() < 0.8
        boundary = (
            BOUNDARIES[lifecycle_id % len(BOUNDARIES)]
            if is_clustered
            else self.choice(BOUNDARIES)
        )
        return boundary + self.choice(SPANS) + self.choice(JITTERS)

    def texts(self, schema) -> dict:
        return {
            field.name: self.pick(TEXTS) for field in schema if field.dataType == TEXT
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _make_event(rng: EdgeCaseRandom, event_id: int) -> dict:
    lifecycle_id = rng.key(NUM_LIFECYCLES)
    received_at = rng.time(lifecycle_id)
    return {
        **rng.texts(EVENT_STORE),
        "event_id": event_id,
        "lifecycle_id": lifecycle_id,
        "event_type": rng.pick(EVENT_TYPES),
        "event_occurred_at": rng.pick(
            [received_at, received_at, rng.time(lifecycle_id)]
        ),
        "event_received_at": rng.pick(
            [epoch_ms(received_at)] * 30 + [epoch_ms(received_at) // 1000, -1]
        ),
        "ingest_ts": received_at + rng.choice(DELAYS) + rng.choice(JITTERS),
        "office_id": rng.pick(["", f"O{rng.key(20)}", f"O{rng.key(20)}"]),
        "customer_id": rng.key(NUM_CUSTOMERS),
        "beneficiary_id": rng.key(NUM_CUSTOMERS),
        "device_id": rng.maybe(rng.randint(1, 120), 0.93),
        "parent_lifecycle_id": rng.maybe(
            rng.choice(
                [(lifecycle_id or 0) - 1, lifecycle_id, rng.key(NUM_LIFECYCLES)]
            ),
            0.3,
        ),
        "risk_channel": rng.pick(["digital", "direct"]),
        "receiver_transaction_currency": rng.pick(CURRENCIES),
        "sender_transaction_currency": rng.pick(CURRENCIES),
        "outcome_decision": rng.pick(OUTCOMES),
        "amount": rng.pick(AMOUNTS),
        "risk_score": rng.pick([-1, 0, 99, 100, 500, 899, 900, 1000, 1001]),
        "triggered_rules": rng.maybe(
            [rng.pick(RULES) for _ in range(rng.randint(0, 5))]
        ),
    }


def _make_message(rng: EdgeCaseRandom, message_id: int) -> dict:
    event_id = rng.randint(1150, 1300)
    fields = {
        "event_id": rng.pick(
            [event_id] * 12 + [str(event_id), 1.5, 2**63, 2**63 - 1, True]
        ),
        "lifecycle_id": rng.pick([7, 8, "7", [7]]),
        "event_type": rng.pick([*EVENT_TYPES, "", 5, {"name": "login"}]),
        "event_occurred_at": rng.pick(
            [
                "2024-03-10T02:30:00.250Z",
                "2024-03-10T02:30:00",
                "2024-13-01T00:00:00Z",
                3,
            ]
        ),
        "event_received_at": rng.pick([1710037800250] * 8 + [-1, "soon", 1e30]),
        "amount": rng.pick(
            ["12.50", "-3", "0.5", "9" * 16] * 4
            + ["9" * 17, "1.234", "1.", "+1", "12\n", 12.5]
        ),
        "unknown": {"event_id": "nested"},
    }
    body = json.dumps(
        {name: value for name, value in fields.items() if rng.random() > 0.04}
    )
    corrupted = [
        "",
        "null",
        "[]",
        f"[{body}]",
        body[:-1],
        body + "}",
        body + body,
        body.replace('"', "'"),
    ]
    return {
        "message_id": message_id,
        "ingest_ts": rng.time(),
        "body": rng.pick([body] * 40 + corrupted),
    }


def _make_office(rng: EdgeCaseRandom) -> dict:
    return {
        "lookup_key": rng.pick(["", "o2", *(f"O{i}" for i in range(1, 14))]),
        "channel": rng.pick(TEXTS),
        "updated_at": rng.pick(BOUNDARIES[:2]),
    }


def _make_lifecycle_record(rng: EdgeCaseRandom, time_column: str) -> dict:
    lifecycle_id = rng.key(NUM_LIFECYCLES + 50)
    time = rng.time(lifecycle_id)
    return {
        "lifecycle_id": lifecycle_id,
        time_column: rng.maybe(time),
        "ingest_ts": time + rng.choice(DELAYS),
    }


def _make_auth(rng: EdgeCaseRandom, auth_id: int) -> dict:
    details = {
        "auth_id": auth_id,
        "reason_code": rng.pick(TEXTS),
        "loss_usd": rng.pick(AMOUNTS),
    }
    return _make_lifecycle_record(rng, "authorised_at") | details


def _make_alert_update(rng: EdgeCaseRandom, update_id: int) -> dict:
    return _make_lifecycle_record(rng, "updated_at") | {
        "update_id": update_id,
        "alert_id": rng.key(90) or 0,
        "alert_status": rng.pick(
            ["open", "open", "in_review", "closed", "closed", "Closed"]
        ),
        "final_decision": rng.pick(["block", "release", "Block"]),
        "queue_name": rng.pick(TEXTS[:4]),
    }


def _make_claim(rng: EdgeCaseRandom, claim_id: int) -> dict:
    return _make_lifecycle_record(rng, "reported_at") | {
        "claim_id": claim_id,
        "fraud_indicator": rng.pick([True, True, False]),
        "fraud_type": rng.pick(TEXTS),
        "loss_usd": rng.pick(AMOUNTS),
    }


def _make_profile(rng: EdgeCaseRandom, change_id: int) -> dict:
    return {
        "change_id": change_id,
        "customer_id": rng.key(NUM_CUSTOMERS),
        "valid_from": rng.maybe(rng.time()),
        "ingest_ts": rng.time(),
        "customer_type": rng.maybe("personal"),
        "portfolio": rng.pick(["retail", "retail", "Retail"]),
        "country_code": rng.maybe("GB"),
        "is_deleted": rng.random() < 0.2,
    }


def _make_rates(rng: EdgeCaseRandom) -> list[dict]:
    days = sorted(
        {rng.time().date() for _ in range(12)} - {day.date() for day in BOUNDARIES[-2:]}
    )
    rates = [Decimal("1"), Decimal("0.5"), Decimal("1.2345"), Decimal("0.000063"), None]
    return [
        {"currency": currency, "rate_date": day, "usd_rate": rng.choice(rates)}
        for currency in ("USD", "GBP", "CHF")
        for day in rng.sample([date(2023, 9, 1), *days], 6)
    ]


def _make_specs() -> list[dict]:
    rows = [
        ("Daily_KPI_Report", "org-1-marts-prod", ["transfer_initiation"], 120),
        (
            "Login_Report",
            "org-1-marts-dev-west",
            ["Login", "LOGIN", "transfer_review"],
            0,
        ),
        ("Idle_Report", "org-dev", [], 7),
    ]
    columns = ("report_name", "project_id", "event_types", "lookback_days")
    return [
        dict(
            zip(columns, row, strict=True),
            first_day=date(2023, 10, 2),
            frequency="Daily",
        )
        for row in rows
    ]
