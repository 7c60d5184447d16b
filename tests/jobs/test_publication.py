from dataclasses import replace
from datetime import date

import pytest

from martwright.defaults import RUN_TIMESTAMP
from martwright.jobs.definitions import DAILY_REPORT, RULE_MART
from martwright.jobs.environments import Deployment, EnvironmentLocations

REPORT = replace(DAILY_REPORT, name="Ann's ${odd} \\ report", steps=())


def test_rejects_environments_sharing_a_namespace():
    with pytest.raises(ValueError, match="namespaces"):
        Deployment(
            dev=EnvironmentLocations("in", "dev", namespace="marts"),
            prod=EnvironmentLocations("in", "prod", namespace="Marts"),
        )
