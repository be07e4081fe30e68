"""Validate and classify feed polls, then stage accepted polls and quarantine invalid ones."""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.model import FEED_POLLS, STAGING, Table
from spokewise.operators.documents import (
    ValidatedPolls,
    validate_configured_polls,
    validate_polls,
)
from spokewise.operators.gate import classify_polls, advance_watermarks
from spokewise.operators.timeline import ARRIVAL_ORDER
from spokewise.session import run_concurrently
from spokewise.sources.store import Transaction
from spokewise.workflows.state import apply_snapshots, partition_initial_trips

_log = logging.getLogger(__name__)

# Configs are defined per layout, not per feed. Cap their count as they are collected to the driver.
MAX_CONFIGURATIONS = 10_000

POLL_LOG = Table(
    "poll_log",
    {
        "poll_id": "bigint",
        "feed_id": "bigint",
        "config_name": "string",
        "fetched_at": "timestamp_ntz",
        "document_id": "string",
        "verdict": "string",
        "decision": "string",
        "system_update_time": "timestamp_ntz",
        "mark_before": "timestamp_ntz",
        "poll_interval_seconds": "double",
        "list_path": "string",
        "bike_count": "int",
    },
)
FEED_WATERMARKS = Table(
    "feed_marks", {"feed_id": "bigint", "system_update_time": "timestamp_ntz"}
)
QUARANTINED_POLLS = Table(
    "quarantined_polls", {**FEED_POLLS.types, "verdict": "string"}
)


@dataclass(frozen=True)
class Route:
    """The target table for accepted rows and the name of the post-load step ('' for none)."""

    target_table: str = STAGING.name
    step: str = ""

    @property
    def table(self) -> Table:
        """The table of staging and poll columns. Custom names are prefixed to avoid collisions."""
        prefix = "" if self.target_table == STAGING.name else "polled_"
        types = {"poll_id": "bigint", "fetched_at": "timestamp_ntz", **STAGING.types}
        return Table(prefix + self.target_table, types)


@dataclass(frozen=True)
class Load:
    """The rows loaded for one route."""

    route: Route
    rows: DataFrame

    @property
    def snapshot_times(self) -> DataFrame:
        """The poll id and timestamp of each loaded snapshot."""
        return self.rows.select("poll_id", "system_update_time").distinct()


Step = Callable[[Transaction, Sequence[Load]], None]


def merge_loads(
    change: Transaction, loads: Sequence[Load], *, with_trips: bool = True
) -> None:
    """Merge the loaded snapshots in arrival order and purge them from staging."""
    snapshots = reduce(DataFrame.union, (load.rows for load in loads))
    apply_snapshots(change, snapshots, ARRIVAL_ORDER, with_trips=with_trips)
    for load in loads:
        change.clear(load.route.table, load.route.step)


# Post-load steps that a config can reference in `sql_function`.
MERGE_STEP = "aggregate_free_bikes"
BUILT_IN_STEPS: Mapping[str, Step] = {MERGE_STEP: merge_loads}


def stage_polls(change: Transaction, polls: DataFrame, step: str = "") -> Load:
    """Append new snapshots from standard-layout polls to staging."""
    _, (load,) = _load_polls(
        change, validate_polls(polls), {Route(step=step): F.lit(True)}
    )
    return load


def stage_listed_bikes(
    change: Transaction, polls: DataFrame, list_paths: Column, target_table: str
) -> tuple[DataFrame, DataFrame]:
    """Stage the bikes found at any of `list_paths` and return the poll log and staged rows."""
    log, (load,) = _load_polls(
        change, validate_polls(polls, list_paths), {Route(target_table): F.lit(True)}
    )
    return log.withColumnRenamed("bike_count", "row_count"), load.rows


def ingest_polls(
    change: Transaction, polls: DataFrame, *, with_trips: bool = True
) -> None:
    """Stage standard-layout polls, then merge all polled snapshots in staging."""
    run_concurrently(
        change.spark,
        lambda: partition_initial_trips(change),
        lambda: stage_polls(change, polls, MERGE_STEP),
    )
    merge_loads(
        change,
        _get_pending_loads(change, [Route(), Route(step=MERGE_STEP)]),
        with_trips=with_trips,
    )


def ingest_by_config(
    change: Transaction,
    polls: DataFrame,
    configs: DataFrame,
    steps: Mapping[str, Step] = BUILT_IN_STEPS,
) -> list[Load]:
    """Load each poll according to its config, then run the configured post-load steps.

    Each step runs once with the loads from all of its routes. Loads whose step is not in `steps`
    stay pending until a run registers it. Polls without a config are skipped and not logged, so a
    later run can pick them up too.
    """
    config_rows = configs.limit(MAX_CONFIGURATIONS + 1).collect()
    if len(config_rows) > MAX_CONFIGURATIONS:
        raise ValueError(f"more than {MAX_CONFIGURATIONS} watcher configurations")
    source_fields = [
        entry.source_field
        for config in config_rows
        for entry in config.name_mapping
        if entry
    ]
    max_depth = max((field.count(".") for field in source_fields if field), default=0)
    names_by_route = defaultdict(list)
    for config in sorted(config_rows, key=lambda config: config.config_name):
        names_by_route[Route(config.target_table, config.sql_function or "")].append(
            config.config_name
        )
    routes = {
        route: F.col("config_name").isin(names_by_route[route])
        for route in names_by_route
    }

    has_list_paths = any(config.list_path for config in config_rows)
    validated = validate_configured_polls(
        polls, configs, max_depth, has_list_paths=has_list_paths
    )
    _, loads = _load_polls(change, validated, routes)
    for step in dict.fromkeys(route.step for route in routes if route.step):
        pending_loads = _get_pending_loads(
            change, [route for route in routes if route.step == step]
        )
        if step not in steps:
            _log.warning("the step %s is not registered, so its loads wait", step)
            continue
        steps[step](change, pending_loads)
        for load in pending_loads:
            change.move(load.route.table, step, Route().step)
    return loads


def _get_pending_loads(change: Transaction, routes: Sequence[Route]) -> list[Load]:
    """Read each route's pending rows from the table partition named after its step."""
    pending_routes = (
        route for route in routes if change.folders(route.table, route.step)
    )
    return [
        Load(route, change.read(route.table, route.step)) for route in pending_routes
    ]


def _load_polls(
    change: Transaction, validated: ValidatedPolls, routes: Mapping[Route, Column]
) -> tuple[DataFrame, list[Load]]:
    """Classify and log new polls, stage or quarantine them, and return the log and the loads.

    Each route receives the accepted polls that match its condition.
    """
    watermarks = change.read(FEED_WATERMARKS)
    log = change.append(
        POLL_LOG,
        classify_polls(filter_new_polls(change, POLL_LOG, validated.polls), watermarks),
    )

    def stage_route(route: Route) -> Load:
        accepted = log.filter("decision = 'accepted'").filter(routes[route])
        rows = validated.staging_rows(accepted.select("document_id", *ARRIVAL_ORDER))
        return Load(route, change.append(route.table, rows, part=route.step))

    def quarantine_invalid() -> None:
        change.append(
            QUARANTINED_POLLS,
            validated.with_payloads(log.filter("decision = 'invalid'")),
        )

    def update_watermarks() -> None:
        change.replace(FEED_WATERMARKS, advance_watermarks(watermarks, log, "feed_id"))

    staging_tasks = [partial(stage_route, route) for route in routes]
    return (
        log,
        run_concurrently(
            change.spark, *staging_tasks, quarantine_invalid, update_watermarks
        )[: len(routes)],
    )


def filter_new_polls(
    change: Transaction, log_table: Table, polls: DataFrame
) -> DataFrame:
    """Return the polls not yet recorded in `log_table`."""
    if not change.folders(log_table):
        return polls
    min_fetched_at = polls.agg(F.min("fetched_at")).scalar()
    logged_polls = change.read(log_table).filter(F.col("fetched_at") >= min_fetched_at)
    return polls.join(logged_polls, "poll_id", "left_anti")
