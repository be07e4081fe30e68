"""Fleet-level analysis: availability over time, and bikes that need manual inspection."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import DAY, HOUR, interval_to_seconds, timestamp_literal
from spokewise.functions.columns import explode_matching_labels, is_true
from spokewise.functions.terms import (
    sum_subtotals,
    is_available,
    is_closed,
    is_low_battery,
)
from spokewise.functions.windows import bike_window
from spokewise.model import BIKE_KEY, SNAPSHOT_KEY, STAGING
from spokewise.operators.skew import join_lookup
from spokewise.operators.timeline import (
    is_missing_from_next_snapshot,
    with_timeline_columns,
)
from spokewise.sources.scratch import checkpoint_reliably


def get_snapshot_as_of(rows: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows of each system's latest snapshot at or before `as_of`."""
    history = rows.filter(F.col("system_update_time") <= timestamp_literal(as_of))
    latest_times = checkpoint_reliably(
        history.groupBy("system_id").agg(
            F.max("system_update_time").alias("system_update_time")
        )
    )
    latest_rows = join_lookup(
        history, latest_times, SNAPSHOT_KEY, spread_by=["bike_id"], how="left_semi"
    )
    return latest_rows.select(*STAGING.columns)


def compute_availability(rows: DataFrame) -> DataFrame:
    """Compute fleet counts per snapshot. A mass dropout loses over half of the previous snapshot.

    Rows are grouped by when their bike was previously seen; bikes seen in the previous snapshot
    count as retained. This takes one shuffle of the rows and no join.
    """
    count_conditions = {
        "listed_count": F.lit(True),
        "reserved_count": F.col("is_reserved"),
        "disabled_count": F.col("is_disabled"),
        "available_count": is_available(),
    }
    previous_seen_time = F.lag("system_update_time").over(
        bike_window("system_update_time")
    )
    per_snapshot = (
        rows.withColumn("seen_before", previous_seen_time)
        .groupBy(*SNAPSHOT_KEY, "seen_before")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *sum_subtotals(*count_conditions),
            F.sum(F.when(F.isnull("seen_before"), F.col("listed_count"))).alias(
                "new_count"
            ),
            F.max(F.struct("seen_before", "listed_count")).alias("freshest"),
        )
    )
    window = Window.partitionBy("system_id").orderBy("system_update_time")
    any_retained = F.col("freshest.seen_before") == F.lag("system_update_time").over(
        window
    )
    retained_count = F.when(any_retained, F.col("freshest.listed_count")).otherwise(0)
    previous_count = F.lag("listed_count", default=0).over(window)
    return per_snapshot.select(
        *SNAPSHOT_KEY,
        *count_conditions,
        F.sum("new_count").over(window).alias("known_count"),
        (previous_count - retained_count).alias("vanished_count"),
        (2 * retained_count < previous_count).alias("is_mass_dropout"),
    )


def drop_partial_snapshots(rows: DataFrame, neighbours: int = 3) -> DataFrame:
    """Drop the rows of snapshots in which a feed temporarily omitted most of its fleet.

    A partial snapshot lists fewer than half as many bikes as one of the `neighbours` snapshots
    before it, and also as one of those after it. Permanent fleet reductions are not affected.
    """
    window = Window.partitionBy("system_id").orderBy("system_update_time")

    def is_below_half_max(start: int, end: int) -> Column:
        return 2 * F.col("count") < F.max("count").over(window.rowsBetween(start, end))

    is_partial = is_below_half_max(-neighbours, -1) & is_below_half_max(1, neighbours)
    row_counts = rows.groupBy(*SNAPSHOT_KEY).count()
    partial_snapshots = checkpoint_reliably(
        row_counts.withColumn("is_partial", is_partial).filter("is_partial")
    )
    return join_lookup(
        rows, partial_snapshots, SNAPSHOT_KEY, spread_by=["bike_id"], how="left_anti"
    )


def detect_id_rotation(rows: DataFrame, bikes: DataFrame) -> DataFrame:
    """Flag systems where unknown bike ids appear more often than departed ids return."""
    next_seq = F.col("next_seq")
    return (
        with_timeline_columns(rows)
        .withColumn("next_seq", F.lead("seq").over(bike_window("seq")))
        .groupBy(*BIKE_KEY)
        .agg(
            F.count_if(is_missing_from_next_snapshot(next_seq)).alias(
                "departure_count"
            ),
            F.count_if(next_seq > F.col("seq") + 1).alias("return_count"),
            (F.min("seq") > 1).alias("came_later"),
        )
        .join(
            bikes.select(*BIKE_KEY, F.lit(True).alias("is_stored")), [*BIKE_KEY], "left"
        )
        .groupBy("system_id")
        .agg(
            *sum_subtotals("departure_count", "return_count"),
            F.count_if(F.col("came_later") & F.isnull("is_stored")).alias(
                "new_id_count"
            ),
        )
        .withColumn("return_share", F.try_divide("return_count", "departure_count"))
        .withColumn("seems_to_rotate", F.col("new_id_count") > F.col("return_count"))
    )


def find_state_inconsistencies(bikes: DataFrame, trips: DataFrame) -> DataFrame:
    """Return one row per bike and inconsistency between the stored bikes and trips."""
    latest_open_start = F.max(F.when(~is_closed(), F.col("start_time")))
    trip_summary = trips.groupBy(*BIKE_KEY).agg(
        F.count_if(~is_closed()).alias("open_trip_count"),
        F.max("start_time").eqNullSafe(latest_open_start).alias("latest_is_open"),
    )
    is_free = F.col("is_free")
    latest_is_open = is_true(F.col("latest_is_open"))
    issues = {
        "no_bike_row": is_free.isNull(),
        "away_without_open_trip": ~is_free & ~latest_is_open,
        "free_with_open_trip": is_free & latest_is_open,
        "older_trip_open": F.col("open_trip_count") > latest_is_open.cast("int"),
        "free_start_mismatch": is_free == F.isnull("free_state_start"),
    }
    return (
        bikes.join(trip_summary, [*BIKE_KEY], "full")
        .select(
            *BIKE_KEY, explode_matching_labels(issues).alias("issue"), "open_trip_count"
        )
        .fillna({"open_trip_count": 0})
    )


def find_bikes_needing_attention(
    bikes: DataFrame,
    now: datetime,
    missing_after: timedelta = DAY,
    idle_after: timedelta = 3 * DAY,
) -> DataFrame:
    """Return one row per bike and inspection reason: 'missing', 'idle', 'disabled' or 'low_range'."""
    is_free = F.col("is_free")
    waiting_since = F.when(is_free, F.col("free_state_start")).otherwise(
        F.col("last_reported")
    )
    elapsed = timestamp_literal(now) - waiting_since
    reasons = {
        "missing": ~is_free & (elapsed > F.lit(missing_after)),
        "idle": is_free & (elapsed > F.lit(idle_after)),
        "disabled": is_free & F.col("is_disabled"),
        "low_range": is_free & is_low_battery(),
    }
    return bikes.select(
        *BIKE_KEY,
        explode_matching_labels(reasons).alias("reason"),
        "lat",
        "lon",
        (interval_to_seconds(elapsed) / HOUR.total_seconds()).alias("waiting_hours"),
    )
