"""The queries by name. Each takes a session and the source of the input tables, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from inspect import signature
from typing import Any

from pyspark.sql import DataFrame

from martwright.audits import feed, lookups, mart, run_log
from martwright.investigations import behaviour, networks, takeovers
from martwright.jobs import (
    erasure,
    event_store,
    export,
    inbox,
    mart_trials,
    masking,
    previews,
    profile_history,
)
from martwright.models import challenger, forecast, segments, unusual
from martwright.reports import (
    alerts,
    changes,
    checks,
    estimates,
    fraud,
    kpis,
    lifecycles,
    payments,
    rules,
    scores,
)
from martwright.streaming import (
    alert_match,
    bursts,
    current_payments,
    event_feed,
    fraud_losses,
    hourly,
    settlements,
)

Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        mart_trials.daily_kpi_report,
        mart_trials.daily_kpi_report_grouped,
        mart_trials.daily_kpi_report_wide,
        mart_trials.daily_kpi_report_restart,
        mart_trials.daily_kpi_report_first_run,
        mart_trials.daily_kpi_report_successive_runs,
        mart_trials.shared_mart_all_reports,
        mart_trials.mart_catalog_publish,
        mart_trials.mart_backfill_month,
        mart_trials.mart_upsert_by_lifecycle,
        mart_trials.mart_loss_refresh,
        mart_trials.mart_retention_purge,
        previews.window_events,
        previews.window_latest_events,
        previews.window_sub_channels,
        previews.window_losses,
        previews.window_usd_amounts,
        previews.window_mart_rows,
        previews.window_totals,
        previews.mart_after_next_run,
        previews.next_run_changes,
        inbox.event_store_load,
        event_store.event_store_deduplication,
        event_store.event_store_validation,
        profile_history.customer_profile_history,
        export.kpi_monthly_export,
        masking.dev_masked_refresh,
        erasure.customer_erasure,
        run_log.report_run_plan,
        run_log.control_run_health,
        feed.extract_drop_reasons,
        feed.late_arrival_profile,
        feed.lookback_coverage,
        feed.ingest_outages,
        lookups.lookup_fanout_audit,
        lookups.orphan_side_records,
        lookups.exchange_rate_coverage,
        mart.mart_double_count_audit,
        mart.mart_source_reconciliation,
        mart.kpi_restatement,
        mart.mart_column_completeness,
        payments.payments_in_usd,
        payments.payment_profile_as_of,
        payments.new_beneficiary_flags,
        payments.daily_decision_kpis,
        payments.approved_payment_sample,
        lifecycles.lifecycle_current_state,
        lifecycles.lifecycle_stage_extracts,
        lifecycles.lifecycle_transitions,
        lifecycles.payment_amendments,
        lifecycles.settlement_times,
        kpis.kpi_subtotals,
        kpis.kpi_rolling_trends,
        kpis.kpi_anomaly_days,
        changes.kpi_change_drivers,
        kpis.currency_corridors,
        fraud.monthly_fraud_rate,
        fraud.detection_effectiveness,
        fraud.fraud_claim_development,
        fraud.top_fraud_beneficiaries,
        fraud.manual_auth_losses,
        checks.challenge_effectiveness,
        checks.analyst_auth_outcomes,
        rules.rule_performance,
        rules.rule_combinations,
        rules.rule_greedy_cover,
        scores.score_threshold_curve,
        scores.score_drift,
        alerts.alert_handling_times,
        alerts.alert_backlog_daily,
        estimates.approx_active_customers,
        estimates.approx_amount_quantiles,
        estimates.approx_heavy_beneficiaries,
        behaviour.customer_velocity,
        behaviour.pass_through_accounts,
        behaviour.duplicate_payments,
        takeovers.takeover_sequences,
        networks.resubmission_chains,
        networks.shared_device_rings,
        networks.fraud_money_hops,
        challenger.fraud_probability_model,
        forecast.daily_volume_forecast,
        segments.customer_segments,
        unusual.unusual_payments,
        event_feed.stream_event_store_load,
        current_payments.stream_mart_upsert,
        hourly.stream_hourly_kpis,
        fraud_losses.stream_fraud_loss_totals,
        alert_match.stream_payment_alert_match,
        settlements.stream_overdue_settlements,
        bursts.stream_payment_bursts,
    )
}


def get_query_summary(query: Query) -> str:
    return query.__doc__.splitlines()[0]


def get_query_defaults(query: Query) -> dict[str, Any]:
    """The query's parameters after the session and the source, with their defaults."""
    _, _, *settings = signature(query).parameters.values()
    return {setting.name: setting.default for setting in settings}
