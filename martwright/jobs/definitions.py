"""Mart report definitions: settings, transformation steps and target tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from martwright.functions.measures import MONEY
from martwright.functions.times import (
    Period,
    ms_to_date,
    timestamp_literal,
    ms_to_timestamp,
)
from martwright.plans import events
from martwright.plans.control import (
    DAILY_KPI,
    LOOKBACK_DAYS,
    filter_by_report,
    get_watermark_date,
)
from martwright.plans.steps import (
    CURRENT_CHANNEL_LOOKUP,
    ALL_CHANNELS_LOOKUP,
    SCREENING_DECISION,
    SCREENING_STAGES,
    LatestEventLookup,
    RollUp,
    RunContext,
    Step,
    add_alert_state,
    add_final_portfolio,
    add_fraud_outcome,
    add_losses,
    add_new_beneficiary_flag,
    add_profile,
    add_usd_amount,
)
from martwright.sources import schemas
from martwright.sources.inputs import Inputs
from martwright.sources.schemas import DAY, FLAG, LONG, TEXT, TIME, build_schema
from martwright.warehouse.mart import MartTable
from martwright.warehouse.tables import AppendTable, conform_to_schema

PAYMENT_DIMENSIONS = (
    "entity",
    "portfolio",
    "risk_channel",
    "payment_class",
    "channel_type",
    "payment_source",
    "outcome_decision",
    "country_code",
    "customer_type",
    "receiver_transaction_currency",
    "sender_transaction_currency",
    "transaction_type",
)
OUTCOME_DIMENSIONS = {
    "alert_indicator": FLAG,
    "alert_status": TEXT,
    "final_decision": TEXT,
    "fraud_indicator": FLAG,
    "fraud_type": TEXT,
}

CONTROL = AppendTable("Report_Control", schemas.REPORT_CONTROL)
# Columns added to the legacy mart schema are populated by WIDE_STEPS and are null in other rows.
RULE_MART = MartTable(
    "Rule_Mart",
    build_schema(
        schemas.RULE_MART,
        challenge_result=TEXT,
        review_result=TEXT,
        screening_decision=TEXT,
        settled_at=TIME,
        cancelled_at=TIME,
        returned_at=TIME,
        **OUTCOME_DIMENSIONS,
        fraud_loss_usd=MONEY,
    ),
)
SUMMED_MART = MartTable(
    "Rule_Mart_Summed",
    build_schema(
        report_name=TEXT,
        create_date=DAY,
        **dict.fromkeys(PAYMENT_DIMENSIONS, TEXT),
        **OUTCOME_DIMENSIONS,
        count_of_payments=LONG,
        transaction_amount_usd=MONEY,
        load_datetime=TIME,
    ),
    time_column="create_date",
)
MARTS = (RULE_MART, SUMMED_MART)
INHERITED_TABLES = {"rule_mart": RULE_MART, "report_control": CONTROL}
CORE_COLUMNS = tuple(schemas.RULE_MART.names)

STANDARD_STEPS = (
    add_losses,
    add_new_beneficiary_flag,
    add_usd_amount,
    add_final_portfolio,
    ALL_CHANNELS_LOOKUP,
)
WIDE_STEPS = (
    LatestEventLookup(
        {
            **SCREENING_STAGES,
            events.CANCELLATION: {"cancelled_at": "event_occurred_at"},
            events.RETURN: {"returned_at": "event_occurred_at"},
        }
    ),
    SCREENING_DECISION,
    add_losses,
    add_alert_state,
    add_fraud_outcome,
    add_new_beneficiary_flag,
    add_usd_amount,
    CURRENT_CHANNEL_LOOKUP,
    add_profile,
)
SUMMED_STEPS = (
    add_alert_state,
    add_fraud_outcome,
    add_usd_amount,
    RollUp(("create_date", *PAYMENT_DIMENSIONS, *OUTCOME_DIMENSIONS)),
)


class UnknownReportError(LookupError):
    """Raised when ``report_specs`` has no row for the report."""


class MissingWatermarkError(LookupError):
    """Raised when the report has no completed run and no ``first_day`` is configured."""


class ClockBehindError(ValueError):
    """Raised when the run time precedes the watermark or ``first_day``, which would delete days without rebuilding them."""


@dataclass(frozen=True)
class Report:
    """A report's source event types, enrichment steps and target mart.

    Every run reprocesses ``lookback_days`` before the watermark to pick up late-arriving events. If there is no
    watermark yet, the run starts at ``first_day``, or fails if that is unset. A run also fails if the ratio of
    inserted to deleted rows would fall below ``min_kept_share``.
    """

    name: str
    event_types: tuple[str, ...] = (events.INITIATION,)
    lookback_days: int = LOOKBACK_DAYS
    first_day: date | None = None
    frequency: str = "Daily"
    min_kept_share: float = 0.0
    steps: tuple[Step, ...] = STANDARD_STEPS
    mart: MartTable = RULE_MART

    @property
    def writer(self) -> str:
        """The writer id shared by all jobs that modify this report, so their transactions cannot interleave."""
        return f"report/{self.name}"

    def next_window(self, control_df: DataFrame, run_time: datetime) -> Period:
        """Return the period from the watermark minus the lookback (or ``first_day``) to the run date, exclusive."""
        watermark = get_watermark_date(
            control_df,
            self.name,
            [mart.name for mart in MARTS if mart.name != self.mart.name],
        )
        start = (
            watermark - timedelta(days=self.lookback_days)
            if watermark
            else self.first_day
        )
        if start is None:
            raise MissingWatermarkError(
                f"{self.name} has no completed run to continue from"
            )
        if run_time.date() < (min_run_date := max(start, watermark or start)):
            raise ClockBehindError(
                f"{self.name} cannot run at {run_time}, which is before {min_run_date}"
            )
        return Period(start, run_time.date())

    def mart_rows(self, context: RunContext) -> DataFrame:
        """Build one run's mart rows by applying all steps to each lifecycle's latest event, dated by received time."""
        latest_df = events.get_latest_versions(
            context.events(self.event_types).drop("payment_note", "triggered_rules")
        )
        base_df = latest_df.withColumns(
            {
                "create_timestamp": ms_to_timestamp(events.RECEIVED_AT),
                "create_date": ms_to_date(events.RECEIVED_AT),
                "count_of_payments": F.lit(1),
            }
        )
        audit_columns = {
            "report_name": F.lit(self.name),
            "load_datetime": timestamp_literal(context.ingested.end),
        }
        return conform_to_schema(
            context.apply(self.steps, base_df).withColumns(audit_columns),
            self.mart.schema,
        )

    def configured(self, inputs: Inputs) -> Report:
        """Return a copy of this report with its settings loaded from ``report_specs``."""
        spec = filter_by_report(inputs.read("report_specs"), self.name).first()
        if spec is None:
            raise UnknownReportError(f"report_specs has no row for {self.name}")
        return self._with_settings(spec)

    @classmethod
    def all_configured(cls, inputs: Inputs) -> list[Report]:
        """Return every report in ``report_specs``, using the standard steps."""
        return [
            cls(spec.report_name)._with_settings(spec)
            for spec in inputs.read("report_specs").collect()
        ]

    def _with_settings(self, spec: Row) -> Report:
        return replace(
            self,
            event_types=tuple(
                event_type for event_type in spec.event_types if event_type is not None
            ),
            lookback_days=spec.lookback_days,
            first_day=spec.first_day,
            frequency=spec.frequency,
        )


DAILY_REPORT = Report(DAILY_KPI)
WIDE_REPORT = Report(DAILY_KPI, steps=WIDE_STEPS)
SUMMED_REPORT = Report("Daily_KPI_Summary", steps=SUMMED_STEPS, mart=SUMMED_MART)
