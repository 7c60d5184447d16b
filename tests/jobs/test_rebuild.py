from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from martwright.defaults import RUN_TIMESTAMP
from martwright.functions.times import Period
from martwright.jobs.definitions import (
    DAILY_REPORT,
    RULE_MART,
)
from martwright.jobs.environments import Deployment, EnvironmentLocations
from tests.support.tables import at, make_control_row

USD = [{"currency": "USD", "rate_date": date(2024, 1, 1), "usd_rate": Decimal(1)}]


def test_next_window_uses_high_watermark_of_completed_runs(inputs_of):
    control_rows = [
        make_control_row("2024-06-28 05:30"),
        make_control_row("2023-12-01", last_update_ts=at("2024-06-30")),
        make_control_row(None),
        make_control_row("2024-06-29", status="Failed"),
        make_control_row("2024-06-30", status="done"),
        make_control_row("2024-06-30", report_name="Other_Report"),
    ]
    control_df = inputs_of(report_control=control_rows).read("report_control")
    assert DAILY_REPORT.next_window(control_df, RUN_TIMESTAMP) == Period(
        date(2024, 2, 29), date(2024, 7, 1)
    )


@pytest.mark.parametrize(
    ("project_id", "environment"),
    [
        ("a-1-marts-dev", "dev"),
        ("a-1-marts-dev-west", "dev"),
        ("a-1-marts-DEV", "prod"),
        ("a-dev-marts-uat", "prod"),
    ],
)
def test_resolves_environment_from_project_id(project_id, environment):
    deployment = Deployment(
        dev=EnvironmentLocations("in", "dev"), prod=EnvironmentLocations("in", "prod")
    )
    assert deployment.locations(project_id).warehouse == environment
    with pytest.raises(ValueError, match="environment"):
        deployment.locations("a-dev")
