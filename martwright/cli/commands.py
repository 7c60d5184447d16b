"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

import re
from argparse import Namespace
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from martwright.catalog import QUERIES, get_query_defaults
from martwright.functions.times import Period
from martwright.jobs import (
    erasure,
    event_store,
    inbox,
    maintenance,
    masking,
    publication,
)
from martwright.jobs.definitions import (
    CONTROL,
    DAILY_REPORT,
    SUMMED_REPORT,
    WIDE_REPORT,
    Report,
)
from martwright.jobs.environments import Deployment, resolve_inputs_as_of
from martwright.jobs.export import export_monthly_metrics
from martwright.jobs.payment_flags import PAYMENT_FLAGS
from martwright.jobs.profile_history import PROFILE_HISTORY, merge_profile_changes
from martwright.jobs.rebuild import adopt_existing, run_report, run_reports
from martwright.session import build_session
from martwright.sources.inputs import Inputs
from martwright.sources.schemas import INPUT_SCHEMAS
from martwright.streaming import (
    alert_match,
    bursts,
    current_payments,
    event_feed,
    fraud_losses,
    hourly,
    settlements,
)
from martwright.warehouse.commits import Snapshot, Warehouse

REPORTS_BY_SHAPE = {
    "standard": DAILY_REPORT,
    "wide": WIDE_REPORT,
    "summed": SUMMED_REPORT,
}
STREAMS = {
    "events": event_feed.EVENT_FEED_JOB,
    "payments": current_payments.PAYMENT_UPSERT_JOB,
    "hourly-kpis": hourly.HOURLY_KPIS_JOB,
    "fraud-losses": fraud_losses.FRAUD_LOSSES_JOB,
    "alert-match": alert_match.ALERT_MATCH_JOB,
    "settlements": settlements.SETTLEMENT_MONITOR_JOB,
    "bursts": bursts.BURST_DETECTION_JOB,
}
TABLES = {
    table.name: table
    for table in (
        CONTROL,
        *(report.mart for report in REPORTS_BY_SHAPE.values()),
        *(maintenance.archive_of(report.mart) for report in REPORTS_BY_SHAPE.values()),
        maintenance.MERGE_LOG,
        inbox.LOADED_EVENTS,
        inbox.REJECTED_MESSAGES,
        event_store.UNIQUE_EVENTS,
        event_store.CLEAN_EVENTS,
        event_store.FAULTY_EVENTS,
        erasure.ERASURE_LOG,
        PAYMENT_FLAGS,
        PROFILE_HISTORY,
        *(stream.result for stream in STREAMS.values()),
    )
}


@dataclass(frozen=True)
class CommandContext:
    """A command's parsed arguments, its target environment, and the warehouse snapshot taken when it started."""

    arguments: Namespace
    deployment: Deployment
    files: Inputs
    warehouse: Warehouse
    snapshot: Snapshot

    @classmethod
    def of(cls, arguments: Namespace) -> CommandContext:
        deployment = Deployment.from_json(arguments.deployment.read_text())
        files, warehouse = deployment.locations(arguments.project_id).open(
            build_session()
        )
        return cls(arguments, deployment, files, warehouse, warehouse.snapshot())

    @property
    def inputs(self) -> Inputs:
        return resolve_inputs_as_of(self.files, self.snapshot)

    @property
    def clock(self) -> datetime:
        return self.arguments.clock or datetime.now(UTC).replace(tzinfo=None)

    @property
    def period(self) -> Period:
        return Period(self.arguments.start, self.arguments.end)

    @property
    def report(self) -> Report:
        template = REPORTS_BY_SHAPE[vars(self.arguments).get("shape", "standard")]
        return (
            replace(template, name=self.arguments.report).configured(self.inputs)
            if self.arguments.report
            else template
        )


def adopt(call: CommandContext) -> None:
    """Initialise the warehouse from the existing mart and run log in the input tables."""
    adopt_existing(call.files, call.warehouse)


def publish(call: CommandContext) -> None:
    """Publish the mart and run log as views in the environment's namespace. Subsequent runs update the views."""
    namespace = call.deployment.locations(call.arguments.project_id).namespace
    if not namespace:
        raise ValueError("the deployment file names no namespace for this environment")
    publication.publish(call.warehouse, namespace)


def run(call: CommandContext) -> None:
    """Rebuild one report's window and log the run."""
    report = replace(call.report, min_kept_share=call.arguments.min_kept_share)
    if call.arguments.first_day:
        report = replace(report, first_day=call.arguments.first_day)
    run_report(call.inputs, call.warehouse, report, call.clock)


def run_all(call: CommandContext) -> None:
    """Rebuild every report in report_specs."""
    min_kept_share = call.arguments.min_kept_share
    reports = [
        replace(report, min_kept_share=min_kept_share)
        for report in Report.all_configured(call.inputs)
    ]
    run_reports(call.inputs, call.warehouse, reports, call.clock)


def backfill(call: CommandContext) -> None:
    """Backfill a closed period to include late-arriving events."""
    maintenance.backfill(
        call.inputs, call.warehouse, call.report, call.period, call.clock
    )


def upsert(call: CommandContext) -> None:
    """Upsert a period's payments into the mart by lifecycle ID."""
    maintenance.upsert_by_lifecycle(
        call.inputs, call.warehouse, call.report, call.period, call.clock
    )


def refresh_losses(call: CommandContext) -> None:
    """Refresh loss amounts on historical mart rows."""
    maintenance.refresh_losses(
        call.inputs, call.warehouse, call.report, call.arguments.before, call.clock
    )


def purge(call: CommandContext) -> None:
    """Move a report's rows dated before the retention cutoff to the archive."""
    maintenance.purge(call.warehouse, call.report, call.arguments.before, call.clock)


def export(call: CommandContext) -> None:
    """Export a report's monthly metrics as CSV files and print the output folder."""
    report = call.report
    print(
        export_monthly_metrics(
            report.mart.read_report(call.snapshot, report.name), call.warehouse
        )
    )


def load_messages(call: CommandContext) -> None:
    """Load new events from the inbox and quarantine invalid messages."""
    inbox.load_messages(replace(call.inputs, added={}), call.warehouse).groupBy(
        "disposition"
    ).count().show()


def deduplicate(call: CommandContext) -> None:
    """Deduplicate events and write one row per event."""
    event_store.deduplicate_events(call.inputs, call.warehouse)


def validate(call: CommandContext) -> None:
    """Split events into valid and invalid records."""
    event_store.validate_events(call.inputs, call.warehouse)


def merge_profiles(call: CommandContext) -> None:
    """Merge the profile changes ingested since the last merge, and before today, into the customer history."""
    merge_profile_changes(call.inputs, call.warehouse, call.clock.date())


def erase(call: CommandContext) -> None:
    """Erase the personal data of customers deleted before today."""
    erasure.erase_deleted_customers(call.files, call.warehouse, call.clock.date())


def refresh_dev(call: CommandContext) -> None:
    """Overwrite the development warehouse with a masked copy of production."""
    if call.deployment.locations(call.arguments.project_id) is not call.deployment.dev:
        raise ValueError("only a development project can be refreshed")
    prod_files, prod_warehouse = call.deployment.prod.open(call.warehouse.spark)
    secret = call.arguments.secret_file.read_text().strip()
    masking.refresh_development(
        resolve_inputs_as_of(prod_files, prod_warehouse.snapshot()),
        call.warehouse,
        secret,
    )


def stream(call: CommandContext) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    inputs = replace(call.files, files_per_batch=call.arguments.files_per_batch)
    STREAMS[call.arguments.stream].start(
        inputs, call.warehouse, call.arguments.every
    ).awaitTermination()


def query(call: CommandContext) -> None:
    """Run a query on the environment's tables without modifying the warehouse."""
    query_fn = QUERIES[call.arguments.query]
    params = {
        name: getattr(call.arguments, name) for name in get_query_defaults(query_fn)
    }
    _write_or_show(
        query_fn(call.warehouse.spark, call.inputs, **params), call.arguments.output
    )


def table(call: CommandContext) -> None:
    """Read a warehouse table."""
    _write_or_show(
        TABLES[call.arguments.table].read(call.snapshot), call.arguments.output
    )


def sql(call: CommandContext) -> None:
    """Run Spark SQL on the environment's tables."""
    statement = call.arguments.statement
    inputs = call.inputs
    warehouse_tables = {name.lower(): table_def for name, table_def in TABLES.items()}
    for name in {*warehouse_tables, *INPUT_SCHEMAS}.intersection(
        re.findall(r"\w+", statement.lower())
    ):
        df = (
            warehouse_tables[name].read(call.snapshot)
            if name in warehouse_tables
            else inputs.read(name)
        )
        df.createOrReplaceTempView(name)
    _write_or_show(call.warehouse.spark.sql(statement), call.arguments.output)


def unreferenced(call: CommandContext) -> None:
    """List warehouse folders that no table has referenced since the given time, so they can be deleted."""
    for folder in call.warehouse.unreferenced_folders(call.arguments.since):
        print(folder)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
