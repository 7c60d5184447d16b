"""Parse raw JSON messages into typed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import micros_to_timestamp
from martwright.sources.schemas import AMOUNT

AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
# Capture groups: date and time to the minute, seconds, and UTC offset.
TIME_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)

# A body that exceeds these limits is quarantined as malformed; without them one message could overflow a task's stack.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": "2000",
    "maxNumLen": "100000",
}


def _scalar_type(value: Column) -> Column:
    """Return the variant's type, or null for arrays and objects, where deep nesting would overflow the stack."""
    is_scalar = (
        value.try_cast("array<boolean>").isNull()
        & value.try_cast("map<string, boolean>").isNull()
    )
    return F.when(is_scalar, F.schema_of_variant(value))


def _parse_integer(value: Column) -> Column:
    return F.when(_scalar_type(value) == "BIGINT", value.try_cast("bigint"))


def _parse_string(value: Column) -> Column:
    return F.when(_scalar_type(value) == "STRING", value.try_cast("string"))


def _parse_amount(value: Column) -> Column:
    text = _parse_string(value)
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(AMOUNT))


def _parse_timestamp(value: Column) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC. Assume UTC if it has no offset."""
    text = _parse_string(value)
    date_time, seconds, offset = (
        F.nullif(F.regexp_extract(text, TIME_PATTERN, group), F.lit(""))
        for group in (1, 2, 3)
    )
    normalised = F.concat(
        date_time, F.coalesce(seconds, F.lit(":00")), F.coalesce(offset, F.lit("Z"))
    )
    return micros_to_timestamp(F.unix_micros(normalised.try_cast("timestamp_ltz")))


FIELD_PARSERS = {
    "event_id": _parse_integer,
    "lifecycle_id": _parse_integer,
    "event_type": _parse_string,
    "event_occurred_at": _parse_timestamp,
    "event_received_at": _parse_integer,
    "office_id": _parse_string,
    "customer_id": _parse_integer,
    "sender_transaction_currency": _parse_string,
    "amount": _parse_amount,
}

# Parse fields as variants to preserve their JSON type: a typed schema would coerce 12 to "12".
BODY_SCHEMA = f"struct<{', '.join(f'{name} variant' for name in FIELD_PARSERS)}>"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the typed event fields (null if unparseable) and ``fault``, the message's first validation error."""
    parsed = _with_parsed_fields(messages)
    typed = parsed.withColumns(
        {
            name: parser(F.col(f"fields.{name}"))
            for name, parser in FIELD_PARSERS.items()
        }
    )
    rejection_reason = (
        F.when(F.isnull("fields"), "malformed")
        .when(F.isnull("event_id"), "bad_event_id")
        .when(F.isnull("event_type"), "bad_event_type")
        .when(_is_unparseable("event_received_at"), "bad_received_at")
        .when(_is_unparseable("amount"), "bad_amount")
    )
    return typed.withColumn("fault", rejection_reason).drop("fields")


def _with_parsed_fields(messages: DataFrame) -> DataFrame:
    """Add the ``fields`` struct, which is null unless the body is exactly one JSON object.

    Spark's parser ignores content after the first value. To detect it, the body is wrapped in an array with a
    sentinel object containing the body's hash. The sentinel is the second element only if there is no trailing content.
    """
    body_hash = F.xxhash64("body")
    wrapped_body = F.concat(
        F.lit("["),
        "body",
        F.lit(',{"event_id":'),
        body_hash.cast("string"),
        F.lit("}]"),
    )
    parsed = messages.withColumn(
        "fields",
        F.from_json(wrapped_body, f"array<{BODY_SCHEMA}>", STRICT_JSON_OPTIONS),
    )
    sentinel_matches = F.get("fields", 1)["event_id"].try_cast("bigint") == body_hash
    return parsed.withColumn("fields", F.when(sentinel_matches, F.get("fields", 0)))


def _is_unparseable(field_name: str) -> Column:
    raw_value = F.col(f"fields.{field_name}")
    return raw_value.isNotNull() & ~F.is_variant_null(raw_value) & F.isnull(field_name)
