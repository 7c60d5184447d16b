import json
from martwright.jobs.inbox import LOADED_EVENTS, REJECTED_MESSAGES, load_messages
from martwright.plans.messages import parse_messages
from martwright.streaming.event_feed import EVENT_FEED_JOB
from tests.support.tables import at, frame

# Synthetic message bodies, most of them intentionally invalid.
VALID_BODY = '{"event_id": 1, "event_type": "login"}'
EXPECTED_FAULTS = {
    VALID_BODY: None,
    f" {VALID_BODY}\n": None,
    '{"event_id": 1, "event_type": "", "amount": null, "extra": {"a": 1, "a": 2}}': None,
    VALID_BODY.replace("}", f', "extra": {"9" * 50_000}}}'): None,
    VALID_BODY.replace("}", f', "extra": {"[" * 1_900}{"]" * 1_900}}}'): None,
    VALID_BODY.replace("}", f', "amount": {"[" * 1_900}{"]" * 1_900}}}'): "bad_amount",
    VALID_BODY.replace("}", f', "amount": {"[" * 90_000}{"]" * 90_000}}}'): "malformed",
    f"{VALID_BODY} and more": "malformed",
    f'{VALID_BODY}, "extra": 0': "malformed",
    f"{VALID_BODY}, {VALID_BODY}": "malformed",
    f"{VALID_BODY}]": "malformed",
    f"5, {VALID_BODY}": "malformed",
    f"[{VALID_BODY}]": "malformed",
    VALID_BODY.replace('"', "'"): "malformed",
    "{}": "bad_event_id",
    VALID_BODY.replace("1", "1.0"): "bad_event_id",
    VALID_BODY.replace("1", '"1"'): "bad_event_id",
    VALID_BODY.replace("event_id", "EVENT_ID"): "bad_event_id",
    VALID_BODY.replace('"login"', "5"): "bad_event_type",
    VALID_BODY.replace(
        "}", ', "event_received_at": 9223372036854775808}'
    ): "bad_received_at",
    VALID_BODY.replace("}", ', "amount": 12.5}'): "bad_amount",
    VALID_BODY.replace("}", ', "amount": "１２"}'): "bad_amount",
}


def test_reports_first_validation_error_per_message(spark):
    parsed_df = parse_messages(
        frame(spark, "body string", [(body,) for body in EXPECTED_FAULTS])
    )
    assert dict(parsed_df.select("body", "fault").collect()) == EXPECTED_FAULTS


def test_parses_timestamps_as_utc(spark):
    expected = {
        "2024-03-01T09:30:00.250Z": at("2024-03-01 09:30:00.250"),
        "2024-03-01T09:30:00+02:00": at("2024-03-01 07:30"),
        "2024-03-01T09:30:00": at("2024-03-01 09:30"),
        "2024-03-01T09:30Z": at("2024-03-01 09:30"),
        "2024-03-01T09:30-0100": at("2024-03-01 10:30"),
        "2024-02-30T09:30:00Z": None,
        "2024": None,
        "now": None,
    }
    bodies = [(text, json.dumps({"event_occurred_at": text})) for text in expected]
    inbox_df = frame(spark, "text string, body string", bodies)
    assert (
        dict(parse_messages(inbox_df).select("text", "event_occurred_at").collect())
        == expected
    )
