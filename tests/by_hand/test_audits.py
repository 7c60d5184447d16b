from datetime import date
from decimal import Decimal

from martwright.audits import feed, lookups, mart, run_log
from martwright.functions.times import MS_PER_DAY, MS_PER_HOUR, Period
from martwright.plans.control import DAILY_KPI
from tests.support.tables import (
    make_alert_update,
    at,
    make_auth,
    claim,
    make_control_row,
    make_event,
    make_mart_row,
    to_epoch_ms,
    rate,
    make_report_spec,
)


def test_report_run_plan(rows_of):
    specs = [
        make_report_spec(DAILY_KPI),
        make_report_spec("New", project_id="a-b-c-dev"),
        make_report_spec("Short", project_id="a-dev"),
    ]
    control_rows = [
        make_control_row("2024-06-28 05:00"),
        make_control_row("2024-06-30", status="done"),
        make_control_row(None),
    ]
    assert rows_of(
        run_log.report_run_plan, report_specs=specs, report_control=control_rows
    ) == {
        (DAILY_KPI, "prod", "2024-06-28 05:00", "2024-02-29", "2024-07-01", False),
        ("New", "dev", None, "2023-10-01", "2024-07-01", True),
        ("Short", "invalid", None, "2023-10-01", "2024-07-01", True),
    }


def test_control_run_health(rows_of):
    control_rows = [
        *[make_control_row("2024-06-20", row_count=0)] * 2,
        make_control_row("2024-06-27"),
        make_control_row("2024-06-28 23:00"),
        make_control_row("2024-06-30", status="Failed"),
    ]
    assert rows_of(
        run_log.control_run_health,
        report_specs=[make_report_spec("Idle")],
        report_control=control_rows,
    ) == {
        (DAILY_KPI, False, 3, 1, "2024-06-28 23:00", 3, 7, 1),
        ("Idle", True, 0, 0, None, None, None, 0),
    }


def test_extract_drop_reasons(rows_of):
    events = [
        make_event(1, "2024-02-28"),
        make_event(1, "2024-07-01"),
        *[make_event(1, "2024-03-01"), make_event(None, "2024-03-01")] * 2,
        make_event(2, "2024-03-01", event_type="transfer_initiation "),
        *(
            make_event(3, "2024-03-01", event_received_at=received_at)
            for received_at in (None, 5, to_epoch_ms("2024-07-01"))
        ),
    ]
    single_row_reasons = (
        "superseded",
        "null_lifecycle",
        "other_type",
        "received_missing",
        "received_before",
        "received_after",
    )
    assert rows_of(feed.extract_drop_reasons, event_store=events) == {
        ("2024-02-28", "ingested_before", 1),
        ("2024-07-01", "ingested_after", 1),
        ("2024-03-01", "kept", 2),
        *(("2024-03-01", reason, 1) for reason in single_row_reasons),
    }


def test_late_arrival_profile(rows_of):
    lags = (-1, MS_PER_HOUR, MS_PER_HOUR + 1, 121 * MS_PER_DAY)
    events = [
        make_event(
            1,
            "2024-03-05",
            event_type="Login",
            event_received_at=to_epoch_ms("2024-03-05") - lag,
        )
        for lag in lags
    ]
    redelivered_event = events[0] | {"ingest_ts": at("2024-04-01")}
    assert rows_of(
        feed.late_arrival_profile, event_store=[*events, redelivered_event]
    ) == {("2024-03-01", "login", 4, 1, 2, 1, 1, MS_PER_HOUR, lags[-1], lags[-1])}


def test_lookback_coverage(rows_of):
    claims = [claim(1, "2024-01-31"), claim(1, "2024-02-01"), claim(9, "2024-06-01")]
    assert rows_of(
        feed.lookback_coverage,
        (7, 30),
        event_store=[make_event(1, "2024-01-01")],
        fraud_claims=claims,
    ) == {
        ("event_store", 7, 1, 0, 0, 0),
        ("event_store", 30, 1, 0, 0, 0),
        ("fraud_claims", 7, 2, 2, 1, 1),
        ("fraud_claims", 30, 2, 1, 1, 0.5),
    }


def test_ingest_outages(rows_of):
    events = [
        make_event(1, f"2024-03-01 {hour}:00", entity="A") for hour in (10, 12, 15, 20)
    ]
    delayed_event = make_event(
        2, "2024-03-01 13:00", entity="A", ingest_ts=at("2024-03-01 15:00")
    )
    assert rows_of(
        feed.ingest_outages,
        event_store=[
            *events,
            delayed_event,
            delayed_event,
            make_event(3, "2024-03-01 17:00"),
        ],
    ) == {
        ("A", "2024-03-01 12:00", "2024-03-01 15:00", 1),
        ("A", "2024-03-01 15:00", "2024-03-01 20:00", 0),
    }


def test_lookup_fanout_audit(rows_of):
    events = [
        make_event(lifecycle_id, "2024-03-01", office_id=office)
        for lifecycle_id, office in enumerate([*"AABCa", None])
    ]
    offices = [
        {"lookup_key": key, "channel": channel}
        for key, channel in ("Ax", "Ay", "Ay", "Bx", "Bx", "Cx")
    ]
    assert rows_of(
        lookups.lookup_fanout_audit, event_store=events, office_channels=offices
    ) == {
        ("A", "conflicting", 2, 3, 2, 4),
        ("B", "repeated", 1, 2, 1, 1),
        ("a", "unmatched", 1, 0, 0, 0),
        (None, "unmatched", 1, 0, 0, 0),
    }


def test_orphan_side_records(rows_of):
    assert rows_of(
        lookups.orphan_side_records,
        event_store=[
            make_event(1, "2024-03-01"),
            make_event(2, "2024-03-01", event_type="login"),
            make_event(None, "2024-03-01"),
        ],
        manual_auths=[make_auth(1, 3), make_auth(None, 4, auth_id=0)],
        alert_updates=[
            make_alert_update(1, "2024-03-01", "open", lifecycle_id=2, update_id=0)
        ]
        * 2,
        fraud_claims=[claim(3, claim_id=0)],
    ) == {
        ("manual_auths", 0, None, "no_key", 4),
        ("alert_updates", 0, 2, "no_initiation", None),
        ("fraud_claims", 0, 3, "unknown_lifecycle", 5),
    }


def test_exchange_rate_coverage(rows_of):
    events = [
        make_event(1, "2024-03-05", sender_transaction_currency=currency)
        for currency in ("GBP", "gbp")
    ]
    period = Period(date(2024, 3, 5), date(2024, 3, 7))
    rates = [rate("GBP", "2024-03-01", "1.25")] * 2
    assert rows_of(
        lookups.exchange_rate_coverage,
        period,
        event_store=events * 2,
        exchange_rates=rates,
    ) == {
        ("GBP", "2024-03-05", 1.25, 4, "ok", 1),
        ("GBP", "2024-03-06", 1.25, 5, "stale", 0),
        ("gbp", "2024-03-05", None, None, "missing", 1),
        ("gbp", "2024-03-06", None, None, "missing", 0),
    }


def test_mart_double_count_audit(rows_of):
    rows = [
        make_mart_row(1, "2024-01-01", transaction_amount_usd=Decimal(9)),
        make_mart_row(1, "2024-02-01", transaction_amount_usd=Decimal(4)),
        *[make_mart_row(2, "2024-01-01")] * 2,
        make_mart_row(3, "2024-01-01"),
        make_mart_row(3, "2024-01-01", report_name="Other"),
    ]
    assert rows_of(mart.mart_double_count_audit, rule_mart=rows) == {
        (1, 2, "2024-01-01", "2024-02-01", "reported_again", 9),
        (2, 2, "2024-01-01", "2024-01-01", "fanned_out", 0),
    }


def test_mart_source_reconciliation(rows_of):
    events = [
        *(
            make_event(n, "2024-03-01", outcome_decision="approve")
            for n in (1, 3, 4, 5, 6)
        ),
        make_event(2, "2024-06-28"),
    ]
    matching_row = make_mart_row(6, "2024-03-01 23:00", outcome_decision="APPROVE")
    rows = [
        *(make_mart_row(lifecycle_id, "2024-03-01") for lifecycle_id in (2, 3, 3, 5)),
        make_mart_row(4, None),
        matching_row,
    ]
    assert rows_of(
        mart.mart_source_reconciliation, event_store=events, rule_mart=rows
    ) == {
        (1, "missing_in_mart", "2024-03-01", 0),
        (2, "missing_in_source", None, 1),
        (3, "repeated_in_mart", "2024-03-01", 2),
        (4, "day_differs", "2024-03-01", 1),
        (5, "outcome_differs", "2024-03-01", 1),
    }


def test_kpi_restatement(rows_of):
    late_event = make_event(
        2, "2024-05-02", ingest_ts=at("2024-06-01"), outcome_decision="Decline"
    )
    events = [make_event(1, "2024-05-01"), late_event, make_event(3, "2024-05-03")]
    claims = [claim(1, "2024-06-30"), claim(3)]
    assert rows_of(mart.kpi_restatement, event_store=events, fraud_claims=claims) == {
        ("2024-05-01", None, 1, 1, 0, 0, 0, 1),
        ("2024-05-02", None, 0, 1, 0, 1, 0, 0),
    }


def test_mart_column_completeness(rows_of):
    rows = [
        make_mart_row(1, "2024-01-09", entity=entity) for entity in ("A", "A", "", None)
    ]
    actual = rows_of(mart.mart_column_completeness, rule_mart=rows)
    assert len(actual) == 21 and actual > {
        (DAILY_KPI, "2024-01-01", "entity", 4, 2, 0.5),
        (DAILY_KPI, "2024-01-01", "portfolio", 4, 4, 1),
        (DAILY_KPI, "2024-01-01", "lifecycle_id", 4, 0, 0),
    }
