"""Table locations for the development and production environments."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

from martwright.jobs.definitions import INHERITED_TABLES
from martwright.jobs.inbox import LOADED_EVENTS
from martwright.jobs.stored_inputs import read_stored_inputs
from martwright.plans.control import ENVIRONMENT_TOKEN_INDEX
from martwright.sources.inputs import Inputs, Source
from martwright.warehouse.commits import Snapshot, Warehouse


@dataclass(frozen=True)
class EnvironmentLocations:
    """An environment's input directory and warehouse, with per-table overrides in ``elsewhere`` and ``catalog``.

    ``namespace`` is the Spark catalog database where the mart and run log are published.
    """

    inputs: Source
    warehouse: str
    elsewhere: Mapping[str, str] = field(default_factory=dict)
    catalog: Mapping[str, str] = field(default_factory=dict)
    namespace: str | None = None

    def open(self, spark: SparkSession) -> tuple[Inputs, Warehouse]:
        inputs = Inputs.of(spark, self.inputs)
        path_overrides = {**inputs.elsewhere, **self.elsewhere}
        catalog = {**inputs.catalog, **self.catalog}
        return replace(inputs, elsewhere=path_overrides, catalog=catalog), Warehouse(
            spark, self.warehouse
        )


@dataclass(frozen=True)
class Deployment:
    """Development and production locations, as defined in a deployment file."""

    dev: EnvironmentLocations
    prod: EnvironmentLocations

    def __post_init__(self):
        if self.dev.warehouse.rstrip("/") == self.prod.warehouse.rstrip("/"):
            raise ValueError("development and production need separate warehouses")
        if (
            self.dev.namespace
            and self.dev.namespace.lower() == (self.prod.namespace or "").lower()
        ):
            raise ValueError("development and production need separate namespaces")

    @classmethod
    def from_json(cls, text: str) -> Deployment:
        return cls(
            **{
                environment: EnvironmentLocations(**paths)
                for environment, paths in json.loads(text).items()
            }
        )

    def locations(self, project_id: str) -> EnvironmentLocations:
        """Return the development locations if the project id's fourth token is exactly 'dev', otherwise production.

        An id with too few tokens raises ``ValueError`` rather than defaulting to production.
        """
        tokens = project_id.split("-")
        if len(tokens) <= ENVIRONMENT_TOKEN_INDEX:
            raise ValueError(
                f"the project id {project_id!r} has no piece that names an environment"
            )
        return self.dev if tokens[ENVIRONMENT_TOKEN_INDEX] == "dev" else self.prod


def resolve_inputs_as_of(inputs: Inputs, snapshot: Snapshot) -> Inputs:
    """Return the inputs overlaid with the snapshot's mart, run log, rewritten tables and loaded events."""
    replaced = {
        name: table.read(snapshot)
        for name, table in INHERITED_TABLES.items()
        if snapshot.parts_of(table.name)
    }
    replaced |= read_stored_inputs(inputs, snapshot)
    added = (
        {"event_store": LOADED_EVENTS.read(snapshot)}
        if snapshot.parts_of(LOADED_EVENTS.name)
        else {}
    )
    return replace(
        inputs,
        replaced={**inputs.replaced, **replaced},
        added={**inputs.added, **added},
    )
