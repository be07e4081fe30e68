"""Alert detection over a batch of snapshots and the state carried over from previous batches."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import HOUR
from spokewise.functions.columns import is_true
from spokewise.functions.terms import is_low_battery
from spokewise.functions.windows import bike_window
from spokewise.model import BIKE_KEY
from spokewise.operators.skew import join_lookup
from spokewise.sources.scratch import checkpoint_reliably

OVERDUE_AFTER = 3 * HOUR


def detect_overdue_bikes(
    snapshots: DataFrame, pending: DataFrame, threshold: timedelta = OVERDUE_AFTER
) -> DataFrame:
    """Return the observations after which a bike became overdue, plus those still pending.

    `alert_at` is the time of the system's first snapshot at least `threshold` after `last_seen`,
    provided the bike has not returned by then. It is null for a bike's latest observation if that
    is not yet overdue; these rows are the next batch's `pending`. Alerted bikes are dropped from
    the state until they reappear in a snapshot.
    """
    candidates = checkpoint_reliably(
        snapshots.select(
            *BIKE_KEY, F.col("system_update_time").alias("last_seen"), "lat", "lon"
        )
        .unionByName(pending)
        .withColumn("back_at", F.lead("last_seen").over(bike_window("last_seen")))
        .withColumn("due", F.col("last_seen") + F.lit(threshold))
        .filter("back_at IS NULL OR back_at > due")
    )
    alert_times = _find_alert_snapshots(
        candidates.select("system_id", "due"), snapshots
    )
    return (
        join_lookup(
            candidates, alert_times, ["system_id", "due"], spread_by=["bike_id"]
        )
        .filter("back_at IS NULL OR alert_at < back_at")
        .select(*BIKE_KEY, "last_seen", "alert_at", "lat", "lon")
    )


def detect_low_battery_transitions(
    snapshots: DataFrame, last_ranges: DataFrame
) -> DataFrame:
    """Return low-battery transitions (`turns_low`) and each bike's latest reading (`is_latest`)."""
    # The stored ranges have a null timestamp, so they sort first.
    window = bike_window("alert_at")
    turns_low = (
        F.isnotnull("alert_at")
        & is_low_battery()
        & ~is_true(is_low_battery("previous_range"))
    )
    return (
        snapshots.withColumnRenamed("system_update_time", "alert_at")
        .select(*BIKE_KEY, "alert_at", "current_range_meters", "lat", "lon")
        .unionByName(last_ranges, allowMissingColumns=True)
        .withColumn("previous_range", F.lag("current_range_meters").over(window))
        .withColumn("is_latest", F.lead("alert_at").over(window).isNull())
        .withColumn("turns_low", turns_low)
        .filter("turns_low OR is_latest")
    )


def _find_alert_snapshots(deadlines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each distinct system and `due`, return the first snapshot at or after it as `alert_at`."""
    update_time = F.col("system_update_time")
    snapshot_times = snapshots.select(
        "system_id", update_time.alias("due"), update_time.alias("snapshot")
    )
    window = Window.partitionBy("system_id").orderBy(F.desc("due"))
    return checkpoint_reliably(
        snapshot_times.unionByName(deadlines, allowMissingColumns=True)
        .distinct()
        .withColumn("alert_at", F.min("snapshot").over(window))
        .filter("snapshot IS NULL")
    )
