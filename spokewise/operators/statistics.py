"""Trailing-window totals of distance, rental time and trip count for the statistics page."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    subtract_interval,
    interval_to_micros,
    period_index,
    period_start,
    timestamp_literal,
)
from spokewise.functions.columns import integer_divide
from spokewise.functions.formats import format_duration
from spokewise.functions.terms import sum_subtotals, is_closed, trip_km, trip_seconds
from spokewise.model import BIKE_KEY
from spokewise.operators.requests import DEFAULT_HOUR_WINDOW
from spokewise.operators.skew import join_lookup, running_sum, with_list_position
from spokewise.sources.scratch import checkpoint_reliably

_TOTAL_COLUMNS = ("total_distance", "total_seconds", "total_trip_count")


def compute_bike_totals(
    trips: DataFrame, now: datetime, hour_window: float = DEFAULT_HOUR_WINDOW
) -> DataFrame:
    """Compute per-bike totals of closed trips that started less than `hour_window` hours ago."""
    totals = _compute_exact_totals(trips, now, hour_window)
    return totals.withColumn("total_seconds", _total_seconds()).select(
        *BIKE_KEY, *_TOTAL_COLUMNS
    )


def build_statistics_report(
    trips: DataFrame,
    now: datetime,
    hour_window: float = DEFAULT_HOUR_WINDOW,
    system_id: str | None = None,
    bike_id: str | None = None,
) -> DataFrame:
    """Return a 'global' row at position 0 and one 'bike' row per bike, by descending distance.

    `system_id` and `bike_id` filter the report to one system or bike. The global row is aggregated
    from the bike rows, so the two always agree and the trips are scanned only once.
    """
    for column, filter_value in {"system_id": system_id, "bike_id": bike_id}.items():
        if filter_value is not None:
            trips = trips.filter(F.col(column) == filter_value)
    order = [F.round("total_distance", 3).desc_nulls_first(), *BIKE_KEY]
    bike_totals = with_list_position(
        _compute_exact_totals(trips, now, hour_window), order
    )
    global_totals = bike_totals.agg(
        *sum_subtotals("total_distance", "total_micros", "total_trip_count"),
        F.lit(0).alias("list_position"),
    )
    return global_totals.unionByName(bike_totals, allowMissingColumns=True).select(
        F.when(F.col("list_position") == 0, "global")
        .otherwise("bike")
        .alias("report_scope"),
        *BIKE_KEY,
        "total_distance",
        _total_seconds().alias("total_seconds"),
        format_duration("total_micros").alias("total_time"),
        F.zeroifnull("total_trip_count").alias("total_trip_count"),
        "list_position",
    )


def evaluate_stats_requests(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute totals for typed requests, each with its own window and optional system and bike.

    To avoid a range join between requests and trips, each window's start time is unioned with the
    trips in its scope and sorted newest first. The running totals at that row are the result.
    """
    request_windows = requests.select(
        "request_id",
        "hour_window",
        F.struct(*BIKE_KEY).alias("scope"),
        subtract_interval("requested_at", "hour_window", HOUR).alias("time"),
    )
    events = (
        explode_trips_by_scope(trips, request_windows)
        .unionByName(request_windows, allowMissingColumns=True)
        .groupBy("scope", "time", F.isnull("request_id").alias("is_trip"))
        .agg(*sum_subtotals(*_TOTAL_COLUMNS))
    )
    window_totals = running_sum(
        checkpoint_reliably(events),
        keys=["scope"],
        block=integer_divide(
            timestamp_literal(datetime.max) - F.col("time"), _block_length()
        ),
        order=[F.desc("time"), "is_trip"],
        **{column: F.col(column) for column in _TOTAL_COLUMNS},
    ).filter("NOT is_trip")
    return (
        join_lookup(
            request_windows,
            checkpoint_reliably(window_totals),
            ["scope", "time"],
            spread_by=["request_id"],
        )
        .select("request_id", "hour_window", *_TOTAL_COLUMNS)
        .fillna({"total_trip_count": 0})
    )


def explode_trips_by_scope(trips: DataFrame, request_windows: DataFrame) -> DataFrame:
    """Emit each closed trip once per matching `scope` with a requested `time` before its start.

    There are four scope types, depending on whether the system and bike IDs are set. The earliest
    requested time overall is pushed down to the trips scan, and the earliest for each scope type
    determines which trips are replicated for that type.
    """
    scope_starts = checkpoint_reliably(
        request_windows.groupBy("scope").agg(F.min("time").alias("earliest"))
    )
    by_scope_type = scope_starts.groupBy(
        *(F.isnotnull(f"scope.{column}") for column in BIKE_KEY)
    )
    bounds = by_scope_type.agg(period_index(F.min("earliest"), MICROSECOND)).collect()

    def starts_after(bound: int) -> Column:
        return F.col("start_time") > period_start(F.lit(bound), MICROSECOND)

    def build_scope(*key_mask: bool) -> Column:
        ids = (
            F.when(F.lit(is_set), F.col(c)).alias(c)
            for c, is_set in zip(BIKE_KEY, key_mask)
        )
        return F.struct(*ids)

    scopes = [
        F.when(starts_after(bound), build_scope(*key_mask))
        for *key_mask, bound in bounds
    ]
    scan_filter = (
        starts_after(min(row[-1] for row in bounds)) if bounds else F.lit(False)
    )
    scoped_trips = trips.filter(is_closed() & scan_filter).withColumn(
        "scope", F.explode(F.array(*scopes or [build_scope(False, False)]))
    )
    return (
        join_lookup(
            scoped_trips, scope_starts, ["scope"], spread_by=["bike_id", "start_time"]
        )
        .filter("start_time > earliest")
        .select(
            "scope",
            F.col("start_time").alias("time"),
            trip_km().alias("total_distance"),
            trip_seconds().alias("total_seconds"),
            F.lit(1).alias("total_trip_count"),
        )
    )


def _block_length() -> Column:
    """Return the running-sum block interval, which is shorter for scopes with more trips."""
    return (
        F.when(F.isnotnull("scope.bike_id"), F.lit(DAY))
        .when(F.isnotnull("scope.system_id"), F.lit(HOUR))
        .otherwise(F.lit(5 * MINUTE))
    )


def _compute_exact_totals(
    trips: DataFrame, now: datetime, hour_window: float
) -> DataFrame:
    # Use a decimal: trips with a 1970 start time from a faulty clock would overflow a 64-bit sum.
    duration = interval_to_micros(F.col("end_time") - F.col("start_time")).cast(
        "decimal(20, 0)"
    )
    window_start = subtract_interval(timestamp_literal(now), F.lit(hour_window), HOUR)
    return (
        trips.filter(is_closed() & (F.col("start_time") > window_start))
        .groupBy(*BIKE_KEY)
        .agg(
            F.sum(trip_km()).alias("total_distance"),
            F.sum(duration).alias("total_micros"),
            F.count("*").alias("total_trip_count"),
        )
    )


def _total_seconds() -> Column:
    return F.col("total_micros").cast("double") / 1e6
