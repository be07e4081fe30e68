"""Streaming jobs. Each reads a table in the data directory until all available data is processed.

When rerun with the same `output_dir`, a job resumes from its checkpoint and reads only new files.
Different jobs must not share an `output_dir`.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokewise.model import (
    BIKE_SEARCHES,
    BIKES,
    FEED_POLLS,
    LOAD_ROWS,
    PLAN_POLLS,
    PRICE_PERIODS,
    STAGING,
    TRIPS,
    Table,
)
from spokewise.operators.prices import explode_charges
from spokewise.operators.requests import DEFAULT_HOUR_WINDOW, DEFAULT_SEARCH, Search
from spokewise.plans.common import NEXT_MIDNIGHT, open_store
from spokewise.sources.store import Store, Version
from spokewise.sources.tables import stream_table
from spokewise.streaming import aggregates, load_gate, sessions, snapshots
from spokewise.streaming.runner import StreamTarget
from spokewise.streaming.watcher import watch_feeds, watch_prices
from spokewise.workflows.state import read_trips

_StreamStarter = Callable[[DataFrame, StreamTarget], StreamingQuery]


def feed_watch_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Process incoming feed polls with the streaming watcher, and return the trips."""
    store = open_store(spark, data_dir, output_dir, BIKES, TRIPS)
    return read_trips(
        _run_until_caught_up(store, data_dir, FEED_POLLS, watch_feeds, restart_dir)
    )


def price_watch_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Stream the pricing feeds, and return each plan's charges per validity period."""
    store = open_store(spark, data_dir, output_dir)
    version = _run_until_caught_up(
        store, data_dir, PLAN_POLLS, watch_prices, restart_dir
    )
    return explode_charges(version.read(PRICE_PERIODS))


def stream_free_bikes_near(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = NEXT_MIDNIGHT,
    search: Search = DEFAULT_SEARCH,
) -> DataFrame:
    """Update the list of rentable bikes near a point as snapshots arrive."""
    store = open_store(spark, data_dir, output_dir, BIKES)
    start = partial(snapshots.publish_bikes_nearby, now=now, search=search)
    return _run_until_caught_up(store, data_dir, STAGING, start).read(
        snapshots.BIKES_NEARBY
    )


def stream_bike_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = NEXT_MIDNIGHT,
    hour_window: float = DEFAULT_HOUR_WINDOW,
) -> DataFrame:
    """Update each bike's trailing-window totals as snapshots arrive."""
    store = open_store(spark, data_dir, output_dir, BIKES, TRIPS)
    start = partial(snapshots.publish_bike_statistics, now=now, hour_window=hour_window)
    return _run_until_caught_up(store, data_dir, STAGING, start).read(
        snapshots.BIKE_STATISTICS
    )


def stream_closed_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each trip once, when its bike reappears in a snapshot."""
    store = open_store(spark, data_dir, output_dir, BIKES)
    version = _run_until_caught_up(
        store, data_dir, STAGING, snapshots.publish_closed_trips
    )
    return version.read(snapshots.CLOSED_TRIPS)


def stream_overdue_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert when a bike has been missing from a healthy feed for three hours."""
    store = open_store(spark, data_dir, output_dir)
    version = _run_until_caught_up(
        store, data_dir, STAGING, snapshots.raise_overdue_alerts
    )
    return version.read(snapshots.OVERDUE_ALERTS)


def stream_low_range_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert each time a bike's battery becomes low."""
    store = open_store(spark, data_dir, output_dir)
    version = _run_until_caught_up(
        store, data_dir, STAGING, snapshots.raise_low_range_alerts
    )
    return version.read(snapshots.LOW_RANGE_ALERTS)


def stream_load_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify incoming snapshots as new, duplicate or late, and forward only the new ones."""
    store = open_store(spark, data_dir, output_dir)
    return _run_until_caught_up(store, data_dir, LOAD_ROWS, load_gate.gate_loads).read(
        load_gate.DELIVERY_LOG
    )


def stream_hourly_availability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly availability per system from staged rows that may arrive out of order."""
    store = open_store(spark, data_dir, output_dir)
    version = _run_until_caught_up(
        store, data_dir, STAGING, aggregates.track_hourly_availability
    )
    return aggregates.read_latest_aggregates(version, aggregates.HOURLY_AVAILABILITY)


def stream_usage_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain 24-hour sliding-window totals per system from trips that may arrive out of order."""
    store = open_store(spark, data_dir, output_dir)
    version = _run_until_caught_up(
        store, data_dir, TRIPS, aggregates.track_usage_windows
    )
    return aggregates.read_latest_aggregates(version, aggregates.USAGE_WINDOWS)


def stream_search_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize search page refreshes from log events that may arrive out of order."""
    store = open_store(spark, data_dir, output_dir)
    version = _run_until_caught_up(
        store, data_dir, BIKE_SEARCHES, sessions.track_sessions
    )
    return sessions.read_sessions(version)


def _run_until_caught_up(
    store: Store,
    data_dir: str,
    source: Table,
    start: _StreamStarter,
    restart_dir: str | None = None,
) -> Version:
    target = StreamTarget(store, restart_dir or f"{store.root}/restart")
    start(stream_table(store.spark, data_dir, source), target).awaitTermination()
    return store.current()
