"""Per-bike metrics and events derived from the snapshot history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import HOUR, interval_to_seconds
from spokewise.functions.columns import is_true
from spokewise.functions.geo import has_gps_fix, distance_meters
from spokewise.functions.terms import LOW_RANGE_METERS, is_available
from spokewise.functions.windows import (
    before,
    bike_window,
    so_far,
    with_unbounded_frame,
)
from spokewise.model import BIKE_KEY, SNAPSHOT_KEY
from spokewise.operators.skew import join_lookup
from spokewise.operators.timeline import (
    find_departures,
    with_timeline_columns,
    build_snapshot_timeline,
)
from spokewise.sources.scratch import checkpoint_reliably


def absences(rows: DataFrame, *more_columns: Column) -> DataFrame:
    """Return one row per bike absence, with its length, distance moved and range lost.

    `more_columns` may reference the last row before the absence, plus `back_lat` and `back_lon`.
    """
    last_missed_seq = F.coalesce(F.col("back_seq") - 1, "last_seq")
    range_drop = F.col("current_range_meters").cast("bigint") - F.col(
        "back_current_range_meters"
    )
    return find_departures(
        rows, "system_update_time", "lat", "lon", "current_range_meters"
    ).select(
        *BIKE_KEY,
        F.col("system_update_time").alias("last_seen"),
        F.col("next_snapshot").alias("missing_from"),
        F.col("back_system_update_time").alias("back_at"),
        (last_missed_seq - F.col("seq")).alias("missed_snapshots"),
        distance_meters("lat", "lon", "back_lat", "back_lon").alias("moved_meters"),
        range_drop.alias("range_drop"),
        *more_columns,
    )


def free_spells(rows: DataFrame) -> DataFrame:
    """Sessionize each bike's rows into maximal runs of consecutive snapshots."""
    window = bike_window("seq")
    is_spell_start = ~F.lag("seq").over(window).eqNullSafe(F.col("seq") - 1)
    first_row = F.when(F.col("opens"), F.struct("system_update_time", "station_id"))
    # The first row's station is part of the grouping key, which keeps this a hash aggregation.
    return (
        with_timeline_columns(rows)
        .withColumn("opens", is_spell_start)
        .withColumn("spell", F.last(first_row, ignorenulls=True).over(so_far(window)))
        .groupBy(*BIKE_KEY, "spell")
        .agg(
            F.col("spell.system_update_time").alias("first_seen"),
            F.max("system_update_time").alias("last_seen"),
            F.count("*").alias("snapshot_count"),
            F.min("last_reported").alias("free_state_start"),
            F.col("spell.station_id").alias("station_id"),
            F.bool_or(F.col("seq") == F.col("last_seq")).alias("is_ongoing"),
        )
        .drop("spell")
    )


def plan_periods(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Return each bike's pricing plans as contiguous validity periods, the last one open-ended.

    For pre-aggregated input, `weight` names the column that holds the number of same-plan rows
    each row represents.
    """
    window = bike_window("system_update_time")
    row_count = F.sum(weight or F.lit(1))
    rows_before_next = F.coalesce(F.lead("rows_before").over(window), "all_rows")
    return (
        rows.withColumns(
            {
                "previous_plan_id": F.lag("pricing_plan_id").over(window),
                "rows_before": F.zeroifnull(row_count.over(before(window))),
                "all_rows": row_count.over(with_unbounded_frame(window)),
            }
        )
        .filter("pricing_plan_id IS DISTINCT FROM previous_plan_id")
        .select(
            *BIKE_KEY,
            F.col("system_update_time").alias("valid_from"),
            F.lead("system_update_time").over(window).alias("valid_to"),
            "pricing_plan_id",
            "previous_plan_id",
            (rows_before_next - F.col("rows_before")).alias("row_count"),
        )
    )


def time_budgets(rows: DataFrame) -> DataFrame:
    """Sum the seconds each bike was available, reserved, disabled and away since first listed.

    Time away is the observed time minus the time listed, so absent bikes need no rows of their own.
    """
    duration = F.coalesce("next_snapshot", "system_update_time") - F.col(
        "system_update_time"
    )
    observed_duration = F.max("last_snapshot") - F.min("system_update_time")

    def sum_seconds(state: Column) -> Column:
        return F.zeroifnull(interval_to_seconds(F.sum(F.when(state, duration))))

    return (
        with_timeline_columns(rows)
        .groupBy(*BIKE_KEY)
        .agg(
            sum_seconds(is_available()).alias("available_seconds"),
            sum_seconds(F.col("is_reserved") & ~F.col("is_disabled")).alias(
                "reserved_seconds"
            ),
            sum_seconds(F.col("is_disabled")).alias("disabled_seconds"),
            interval_to_seconds(observed_duration - F.sum(duration)).alias(
                "away_seconds"
            ),
        )
    )


def silent_moves(rows: DataFrame, min_meters: float = 200) -> DataFrame:
    """Find moves between consecutive snapshots that both list the bike, which no trip records."""
    window = bike_window("system_update_time")
    lead_columns = ("system_update_time", "lat", "lon", "station_id")
    moves = (
        rows.withColumns(
            {f"to_{name}": F.lead(name).over(window) for name in lead_columns}
        )
        .filter(has_gps_fix("lat", "lon") & has_gps_fix("to_lat", "to_lon"))
        .withColumn("moved_meters", distance_meters("lat", "lon", "to_lat", "to_lon"))
        .filter(F.col("moved_meters") > min_meters)
    )
    return (
        _with_next_snapshot(moves, rows)
        .filter("to_system_update_time = next_snapshot")
        .select(
            *BIKE_KEY,
            F.col("system_update_time").alias("from_time"),
            F.col("next_snapshot").alias("to_time"),
            "moved_meters",
            F.col("station_id").alias("from_station_id"),
            "to_station_id",
        )
    )


def battery_swaps(rows: DataFrame, min_gain_meters: int = 10_000) -> DataFrame:
    """Detect battery swaps from jumps in range, with the time the old battery became low."""
    window = bike_window("detected_at")
    was_low = is_true(F.col("range_before") < LOW_RANGE_METERS)
    became_low = (F.col("range_after") < LOW_RANGE_METERS) & ~was_low
    low_since = F.max(F.when(became_low, F.col("detected_at"))).over(before(window))
    swaps = (
        rows.withColumnsRenamed(
            {"system_update_time": "detected_at", "current_range_meters": "range_after"}
        )
        .withColumn("range_before", F.lag("range_after").over(window))
        .withColumn("system_update_time", F.lag("detected_at").over(window))
        .withColumn("low_since", F.when(was_low, low_since))
        .filter(
            F.col("range_after").cast("bigint") - F.col("range_before")
            >= min_gain_meters
        )
    )
    return _with_next_snapshot(swaps, rows).select(
        *BIKE_KEY,
        "detected_at",
        "range_before",
        "range_after",
        (F.col("next_snapshot") < F.col("detected_at")).alias("while_away"),
        "low_since",
    )


def clock_faults(rows: DataFrame, stale_after: timedelta = HOUR) -> DataFrame:
    """Find bikes whose report timestamps are in the future, stale or out of order."""
    previous_reported = F.lag("last_reported").over(bike_window("system_update_time"))
    lag = F.col("system_update_time") - F.col("last_reported")
    return (
        rows.withColumn("went_back", F.col("last_reported") < previous_reported)
        .groupBy(*BIKE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(lag < F.lit(timedelta(0))).alias("future_rows"),
            F.count_if(lag > F.lit(stale_after)).alias("stale_rows"),
            F.count_if("went_back").alias("backward_rows"),
            interval_to_seconds(F.max(lag)).alias("max_lag_seconds"),
        )
        .filter("future_rows + stale_rows + backward_rows > 0")
    )


def _with_next_snapshot(events: DataFrame, rows: DataFrame) -> DataFrame:
    """Add `next_snapshot` from the timeline of `rows` to `events` only, to keep the join small."""
    timeline = checkpoint_reliably(
        build_snapshot_timeline(rows).select(*SNAPSHOT_KEY, "next_snapshot")
    )
    return join_lookup(events, timeline, SNAPSHOT_KEY, spread_by=["bike_id"])
