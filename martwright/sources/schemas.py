"""Explicit schemas for all input tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from martwright.functions.measures import MONEY

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
DAY = DateType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(18, 2)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of ``base`` if given."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


EVENT_STORE = build_schema(
    event_id=LONG,
    lifecycle_id=LONG,
    event_type=TEXT,
    event_occurred_at=TIME,
    event_received_at=LONG,
    ingest_ts=TIME,
    office_id=TEXT,
    customer_id=LONG,
    beneficiary_id=LONG,
    device_id=LONG,
    parent_lifecycle_id=LONG,
    entity=TEXT,
    portfolio=TEXT,
    risk_channel=TEXT,
    payment_class=TEXT,
    channel_type=TEXT,
    payment_source=TEXT,
    country_code=TEXT,
    customer_type=TEXT,
    receiver_transaction_currency=TEXT,
    sender_transaction_currency=TEXT,
    transaction_type=TEXT,
    outcome_decision=TEXT,
    amount=AMOUNT,
    risk_score=INT,
    triggered_rules=ArrayType(TEXT),
    payment_note=TEXT,
)

EVENT_INBOX = build_schema(message_id=LONG, ingest_ts=TIME, body=TEXT)

OFFICE_CHANNELS = build_schema(lookup_key=TEXT, channel=TEXT, updated_at=TIME)

MANUAL_AUTHS = build_schema(
    auth_id=LONG,
    lifecycle_id=LONG,
    authorised_at=TIME,
    ingest_ts=TIME,
    analyst_id=LONG,
    reason_code=TEXT,
    loss_usd=AMOUNT,
)

ALERT_UPDATES = build_schema(
    update_id=LONG,
    alert_id=LONG,
    lifecycle_id=LONG,
    updated_at=TIME,
    ingest_ts=TIME,
    alert_status=TEXT,
    final_decision=TEXT,
    queue_name=TEXT,
    analyst_id=LONG,
)

FRAUD_CLAIMS = build_schema(
    claim_id=LONG,
    lifecycle_id=LONG,
    reported_at=TIME,
    ingest_ts=TIME,
    fraud_indicator=FLAG,
    fraud_type=TEXT,
    loss_usd=AMOUNT,
    narrative=TEXT,
)

CUSTOMER_PROFILES = build_schema(
    change_id=LONG,
    customer_id=LONG,
    valid_from=TIME,
    ingest_ts=TIME,
    customer_type=TEXT,
    portfolio=TEXT,
    country_code=TEXT,
    is_deleted=FLAG,
)

RULE_MART = build_schema(
    report_name=TEXT,
    create_timestamp=TIME,
    entity=TEXT,
    portfolio=TEXT,
    risk_channel=TEXT,
    payment_class=TEXT,
    final_portfolio=TEXT,
    channel_type=TEXT,
    payment_source=TEXT,
    outcome_decision=TEXT,
    country_code=TEXT,
    customer_type=TEXT,
    new_beneficiary_flag=TEXT,
    receiver_transaction_currency=TEXT,
    sender_transaction_currency=TEXT,
    transaction_type=TEXT,
    transaction_amount_usd=MONEY,
    count_of_payments=LONG,
    mnly_auth_loss_amt=MONEY,
    mnly_auth_loss_cnt=LONG,
    channel_subtype=TEXT,
    load_datetime=TIME,
    lifecycle_id=LONG,
)

EXCHANGE_RATES = build_schema(currency=TEXT, rate_date=DAY, usd_rate=DecimalType(12, 6))

REPORT_CONTROL = build_schema(
    proc_name=TEXT,
    report_name=TEXT,
    target_table=TEXT,
    frequency=TEXT,
    start_time=TIME,
    end_time=TIME,
    status=TEXT,
    last_update_ts=TIME,
    comments=TEXT,
    row_count=LONG,
)

REPORT_SPECS = build_schema(
    report_name=TEXT,
    project_id=TEXT,
    event_types=ArrayType(TEXT),
    lookback_days=INT,
    first_day=DAY,
    frequency=TEXT,
)

INPUT_SCHEMAS = {
    "event_store": EVENT_STORE,
    "event_inbox": EVENT_INBOX,
    "office_channels": OFFICE_CHANNELS,
    "manual_auths": MANUAL_AUTHS,
    "alert_updates": ALERT_UPDATES,
    "fraud_claims": FRAUD_CLAIMS,
    "customer_profiles": CUSTOMER_PROFILES,
    "rule_mart": RULE_MART,
    "exchange_rates": EXCHANGE_RATES,
    "report_control": REPORT_CONTROL,
    "report_specs": REPORT_SPECS,
}
