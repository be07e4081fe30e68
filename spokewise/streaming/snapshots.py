"""Streaming jobs that process full snapshots in event-time order.

The main signal is a bike's absence from a snapshot, which produces no row to trigger a keyed state
update. State is therefore stored in a table with one row per bike. Since a snapshot lists most of
its fleet, rewriting that table costs about as much as reading the batch.
"""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import subtract_hours
from spokewise.model import BIKE_KEY_TYPES, BIKES, STAGING, TRIPS, Table
from spokewise.operators import alerts
from spokewise.operators.merge import extract_closed_trips, turning_points
from spokewise.operators.requests import DEFAULT_HOUR_WINDOW, DEFAULT_SEARCH, Search
from spokewise.operators.searches import FOUND_BIKE_COLUMNS, free_bikes_near
from spokewise.operators.statistics import compute_bike_totals
from spokewise.session import run_concurrently
from spokewise.sources.scratch import checkpoint_reliably
from spokewise.sources.store import Transaction
from spokewise.streaming.runner import BatchHandler, StreamTarget
from spokewise.workflows.state import (
    apply_if_newer,
    apply_snapshots,
    read_trips,
    write_bikes,
)

_POSITION_TYPES = {"lat": "float", "lon": "float"}

BIKES_NEARBY = Table(
    "bikes_nearby", {c: BIKES.types.get(c, "double") for c in FOUND_BIKE_COLUMNS}
)
BIKE_STATISTICS = Table(
    "bike_statistics",
    {
        **BIKE_KEY_TYPES,
        "total_distance": "double",
        "total_seconds": "double",
        "total_trip_count": "bigint",
    },
)
CLOSED_TRIPS = Table(
    "closed_trips", {**BIKE_KEY_TYPES, "closed_at": "timestamp_ntz", **TRIPS.types}
)
OVERDUE_ALERTS = Table(
    "overdue_alerts",
    {
        **BIKE_KEY_TYPES,
        "last_seen": "timestamp_ntz",
        "alert_at": "timestamp_ntz",
        **_POSITION_TYPES,
    },
)
LOW_RANGE_ALERTS = Table(
    "low_range_alerts",
    {
        **BIKE_KEY_TYPES,
        "alert_at": "timestamp_ntz",
        "current_range_meters": "int",
        "previous_range": "int",
        **_POSITION_TYPES,
    },
)
_WATCHED_BIKES = Table(
    "watched_bikes", {**BIKE_KEY_TYPES, "last_seen": "timestamp_ntz", **_POSITION_TYPES}
)
_LAST_RANGES = Table("last_ranges", {**BIKE_KEY_TYPES, "current_range_meters": "int"})


def publish_bikes_nearby(
    rows: DataFrame,
    target: StreamTarget,
    now: datetime | None = None,
    search: Search = DEFAULT_SEARCH,
) -> StreamingQuery:
    """Refresh `bikes_nearby` with the search results. `now` defaults to batch processing time."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        apply_snapshots(txn, batch_df, with_trips=False)
        nearby_df = free_bikes_near(txn.read(BIKES), now or datetime.now(UTC), search)
        txn.replace(BIKES_NEARBY, nearby_df)

    return _start_snapshot_stream(rows, target, process_batch)


def publish_bike_statistics(
    rows: DataFrame,
    target: StreamTarget,
    now: datetime | None = None,
    hour_window: float = DEFAULT_HOUR_WINDOW,
) -> StreamingQuery:
    """Refresh `bike_statistics` with each bike's trailing-window totals.

    Totals are recomputed from the merged trips rather than accumulated per batch, because a bike's
    return may overwrite the end of a trip that was already counted.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        apply_snapshots(txn, batch_df)
        as_of = now or datetime.now(UTC)
        recent_trips_df = read_trips(txn, subtract_hours(as_of, hour_window))
        txn.replace(
            BIKE_STATISTICS, compute_bike_totals(recent_trips_df, as_of, hour_window)
        )

    return _start_snapshot_stream(rows, target, process_batch)


def publish_closed_trips(rows: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append each trip to `closed_trips` once, in the batch in which its bike returns."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        change_points_df = checkpoint_reliably(
            turning_points(batch_df, txn.read(BIKES))
        )
        run_concurrently(
            txn.spark,
            lambda: write_bikes(txn, change_points_df),
            lambda: txn.append(CLOSED_TRIPS, extract_closed_trips(change_points_df)),
        )

    return _start_snapshot_stream(rows, target, process_batch)


def raise_overdue_alerts(
    rows: DataFrame, target: StreamTarget, after: timedelta = alerts.OVERDUE_AFTER
) -> StreamingQuery:
    """Append to `overdue_alerts` once per absence from an active feed that exceeds `after`."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        last_seen_df = checkpoint_reliably(
            alerts.detect_overdue_bikes(batch_df, txn.read(_WATCHED_BIKES), after)
        )
        run_concurrently(
            txn.spark,
            lambda: txn.append(
                OVERDUE_ALERTS, last_seen_df.filter("alert_at IS NOT NULL")
            ),
            lambda: txn.replace(
                _WATCHED_BIKES, last_seen_df.filter("alert_at IS NULL")
            ),
        )

    return _start_snapshot_stream(
        rows.select(*STAGING.key, *_POSITION_TYPES), target, process_batch
    )


def raise_low_range_alerts(rows: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append to `low_range_alerts` each time a bike transitions to low battery."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        readings_df = checkpoint_reliably(
            alerts.detect_low_battery_transitions(batch_df, txn.read(_LAST_RANGES))
        )
        run_concurrently(
            txn.spark,
            lambda: txn.append(LOW_RANGE_ALERTS, readings_df.filter("turns_low")),
            lambda: txn.replace(_LAST_RANGES, readings_df.filter("is_latest")),
        )

    return _start_snapshot_stream(
        rows.select(*STAGING.key, *_POSITION_TYPES, "current_range_meters"),
        target,
        process_batch,
    )


def _start_snapshot_stream(
    rows: DataFrame, target: StreamTarget, apply: BatchHandler
) -> StreamingQuery:
    return target.start(rows, partial(apply_if_newer, apply=apply))
