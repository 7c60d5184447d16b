"""Pipeline steps that transform a report's events into mart rows.

A report defines a list of steps. Each takes the previous step's output and the run context, and typically adds
columns. Put the steps that join on ``lifecycle_id`` first, so they reuse the shuffle from ranking the events.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.measures import coalesce_zero
from martwright.functions.times import Period
from martwright.operators.joins import lookup_join
from martwright.operators.latest import latest_per_key
from martwright.plans.beneficiaries import (
    NEW_BENEFICIARY_COLUMN,
    with_new_beneficiary_flag,
)
from martwright.plans.events import (
    CHALLENGE,
    RECEIVED_AT,
    REVIEW,
    SETTLEMENT,
    VERSION_ORDER,
    has_type,
    payments,
)
from martwright.plans.outcomes import (
    aggregate_lifecycle_losses,
    with_alerts,
    with_fraud,
)
from martwright.plans.profiles import with_profile
from martwright.plans.rates import with_usd
from martwright.sources.inputs import Inputs

FlagsReader = Callable[[Period], DataFrame]


class DuplicateLookupKey(ValueError):
    """Raised when a lookup that must be unique has duplicate keys, which would fan out the join."""


@dataclass(frozen=True)
class RunContext:
    """The inputs of one run, filtered to the ``ingested`` period and, for events, also the ``received`` period.

    ``stored_flags`` reads the new-beneficiary flags of the payments ingested in a period. If omitted, the flags are
    derived from the full event history.
    """

    inputs: Inputs
    ingested: Period = Period()
    received: Period = Period()
    stored_flags: FlagsReader | None = None

    @classmethod
    def of_window(
        cls, inputs: Inputs, window: Period, stored_flags: FlagsReader | None = None
    ) -> RunContext:
        return cls(inputs, window, window, stored_flags)

    def events(self, event_types: Sequence[str]) -> DataFrame:
        """Return all versions of the run's events of the given types, matched case-insensitively."""
        return self.recent("event_store").where(
            has_type(*event_types) & self.received.holds_ms(RECEIVED_AT)
        )

    def recent(self, table: str) -> DataFrame:
        """Read the rows ingested within the run's period."""
        return self.inputs.read(table, self.ingested)

    def history(self, table: str) -> DataFrame:
        """Read all rows ingested before the end of the run's period."""
        return self.inputs.read(table, Period(end=self.ingested.end))

    def flagged_payments(self) -> DataFrame:
        """Return a superset of the run's payments, with their new-beneficiary flags."""
        if self.stored_flags:
            return self.stored_flags(self.ingested)
        return with_new_beneficiary_flag(payments(self.history("event_store")))

    def apply(self, steps: Sequence[Step], rows: DataFrame) -> DataFrame:
        return reduce(lambda df, step: step(df, self), steps, rows)


Step = Callable[[DataFrame, RunContext], DataFrame]


@dataclass(frozen=True)
class Derive:
    """Add or replace columns using SQL expressions."""

    columns: Mapping[str, str]

    def __call__(self, rows: DataFrame, run: RunContext) -> DataFrame:
        return rows.withColumns(
            {name: F.expr(expression) for name, expression in self.columns.items()}
        )


@dataclass(frozen=True)
class Filter:
    """Keep only the rows that meet a SQL condition, such as ``lifecycle_id IS NOT NULL``."""

    condition: str

    def __call__(self, rows: DataFrame, run: RunContext) -> DataFrame:
        return rows.where(self.condition)


@dataclass(frozen=True)
class LatestEventLookup:
    """Add columns from the lifecycle's latest event of each given type within the run.

    ``columns`` maps each event type to SQL expressions evaluated on that event. The lookup needs one scan of the
    events and one shuffle, regardless of the number of types.
    """

    columns: Mapping[str, Mapping[str, str]]

    def __call__(self, rows: DataFrame, run: RunContext) -> DataFrame:
        return self.added_to(rows, run.events(list(self.columns)))

    def added_to(self, rows: DataFrame, events: DataFrame) -> DataFrame:
        """Apply the lookup using ``events`` instead of the run's events."""
        version = F.struct(*VERSION_ORDER)
        latest_exprs = (
            F.max_by(
                F.struct(*map(F.expr, _alias_expressions(columns))),
                F.when(has_type(event_type), version),
            ).alias(event_type)
            for event_type, columns in self.columns.items()
        )
        latest_events = (
            events.where(has_type(*self.columns))
            .groupBy("lifecycle_id")
            .agg(*latest_exprs)
        )
        return rows.join(
            latest_events.select("lifecycle_id", *map("`{}`.*".format, self.columns)),
            "lifecycle_id",
            "left",
        )


@dataclass(frozen=True)
class Lookup:
    """Join a lookup table, read in full, and add ``columns``, which are SQL expressions on that table.

    ``on`` maps the input's join keys to the table's. Duplicate lookup keys produce one row per match, unless
    ``newest_by`` deduplicates them or ``must_be_unique`` makes them an error.
    """

    table: str
    on: Mapping[str, str]
    columns: Mapping[str, str]
    newest_by: tuple[str, ...] = ()
    must_be_unique: bool = False

    def __call__(self, rows: DataFrame, run: RunContext) -> DataFrame:
        lookup_keys = list(self.on.values())
        lookup_df = run.inputs.read(self.table)
        if self.newest_by:
            lookup_df = latest_per_key(lookup_df, lookup_keys, self.newest_by)
        elif self.must_be_unique and (
            duplicate := lookup_df.groupBy(lookup_keys)
            .count()
            .dropna()
            .where("count > 1")
            .first()
        ):
            raise DuplicateLookupKey(f"{self.table} repeats a key: {duplicate}")
        return lookup_join(
            rows,
            lookup_df.selectExpr(
                *_alias_expressions(self.on), *_alias_expressions(self.columns)
            ),
            list(self.on),
        )


@dataclass(frozen=True)
class RollUp:
    """Group by ``dimensions`` and sum ``measures``."""

    dimensions: tuple[str, ...]
    measures: tuple[str, ...] = ("count_of_payments", "transaction_amount_usd")

    def __call__(self, rows: DataFrame, run: RunContext) -> DataFrame:
        return rows.groupBy(*self.dimensions).agg(
            *(F.sum(measure).alias(measure) for measure in self.measures)
        )


ALL_CHANNELS_LOOKUP = Lookup(
    "office_channels",
    on={"office_id": "lookup_key"},
    columns={"channel_subtype": "channel"},
)
CURRENT_CHANNEL_LOOKUP = Lookup(
    "office_channels",
    ALL_CHANNELS_LOOKUP.on,
    ALL_CHANNELS_LOOKUP.columns,
    ("updated_at", "channel"),
)
SCREENING_STAGES = {
    CHALLENGE: {"challenge_result": "lower(outcome_decision)"},
    REVIEW: {"review_result": "lower(outcome_decision)"},
    SETTLEMENT: {"settled_at": "event_occurred_at", "is_settled": "true"},
}
SCREENING_DECISION = Derive(
    {"screening_decision": "coalesce(review_result, lower(outcome_decision))"}
)


def add_usd_amount(rows: DataFrame, run: RunContext) -> DataFrame:
    """Add ``transaction_amount_usd``, using the sender currency's latest rate as of the received date."""
    return with_usd(rows, run.inputs.read("exchange_rates")).withColumnRenamed(
        "amount_usd", "transaction_amount_usd"
    )


def add_losses(rows: DataFrame, run: RunContext) -> DataFrame:
    """Add the sum and count of losses from the manual authorisations ingested within the run."""
    joined = rows.join(
        aggregate_lifecycle_losses(run.recent("manual_auths")), "lifecycle_id", "left"
    )
    measures = {
        "mnly_auth_loss_amt": F.col("loss_amt"),
        "mnly_auth_loss_cnt": coalesce_zero("loss_cnt"),
    }
    return joined.withColumns(measures).drop("loss_amt", "loss_cnt")


def add_alert_state(rows: DataFrame, run: RunContext) -> DataFrame:
    """Add ``alert_indicator`` and the latest alert status and decision within the run."""
    return with_alerts(rows, run.recent("alert_updates"))


def add_fraud_outcome(rows: DataFrame, run: RunContext) -> DataFrame:
    """Add ``fraud_indicator``, the fraud type and the loss from the confirmed claims ingested within the run."""
    return with_fraud(rows, run.recent("fraud_claims")).withColumnRenamed(
        "is_fraud", "fraud_indicator"
    )


def add_profile(rows: DataFrame, run: RunContext) -> DataFrame:
    """Add ``final_portfolio`` and correct the payer's type and country from the run's profile history."""
    return with_profile(rows, run.history("customer_profiles"))


def add_final_portfolio(rows: DataFrame, run: RunContext) -> DataFrame:
    """Add ``final_portfolio`` from the run's profile history, leaving the payer's type and country unchanged."""
    return with_profile(rows, run.history("customer_profiles"), corrected=())


def add_new_beneficiary_flag(rows: DataFrame, run: RunContext) -> DataFrame:
    """Flag a customer's first-ever payment to a beneficiary 'Y' and subsequent payments 'N'."""
    return rows.join(
        run.flagged_payments().select("lifecycle_id", NEW_BENEFICIARY_COLUMN),
        "lifecycle_id",
        "left",
    )


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]
