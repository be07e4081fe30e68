"""Classify bike absences as rentals, repairs, van moves or feed flicker (transient dropouts).

Absences are unlabelled, so they are clustered and each cluster is assigned the cause whose
prototype is nearest to its centroid.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.columns import clamp
from spokewise.functions.geo import has_gps_fix, map_cell
from spokewise.learning.common import with_features, with_named_groups
from spokewise.operators.history import absences
from spokewise.operators.skew import join_lookup
from spokewise.sources.scratch import checkpoint_reliably

_FEATURES = ("moved", "drained", "recharged", "disabled", "long")
_CAUSE_PROTOTYPES = (
    ("rental", (1, 1, 0, 0, 0.1)),
    ("rental", (0, 1, 0, 0, 0.1)),
    ("van_move", (1, 0, 0, 0, 0.2)),
    ("repair", (0.7, 0, 1, 0, 0.5)),
    ("repair", (0.7, 0.5, 0.3, 1, 0.6)),
    ("flicker", (0, 0, 0, 0, 0)),
    ("flicker", (0, 0, 0, 1, 0)),
)
# Thresholds at which each signal saturates at 1.
_SIGNIFICANT_MOVE_METERS = 200
_SIGNIFICANT_RECHARGE_METERS = 5000
_LONG_ABSENCE_SNAPSHOTS = 16.0
_VANLOAD_BIKES = 4
# A whole fleet disappearing at once suggests a feed dropout, so the movement and range-loss
# thresholds are scaled by up to this factor to require stronger evidence of another cause.
_DROPOUT_PENALTY = 3
_DEPARTURE_KEY = ("system_id", "last_seen")
# Bikes moved together if they share a departure snapshot, return snapshot and return grid cell.
_JOURNEY_KEY = ("system_id", "missing_from", "back_at", "back_y", "back_x")


def classify_absences(snapshots: DataFrame, num_clusters: int = 12) -> DataFrame:
    """Return each absence with its cluster and likely `cause` ('still_away' if ongoing)."""
    absences_df = checkpoint_reliably(
        absences(
            snapshots,
            F.col("is_disabled").alias("was_disabled"),
            (F.col("current_range_meters") > 0).alias("has_motor"),
            (has_gps_fix("lat", "lon") & has_gps_fix("back_lat", "back_lon")).alias(
                "is_located"
            ),
            map_cell("back_lat").alias("back_y"),
            map_cell("back_lon").alias("back_x"),
        )
    )
    closed_df = absences_df.filter("back_at IS NOT NULL")
    moved_without_drain = (F.col("moved_meters") >= _SIGNIFICANT_MOVE_METERS) & (
        F.col("range_drop") <= 0
    )
    journeys = closed_df.filter(F.col("is_located") & moved_without_drain).groupBy(
        *_JOURNEY_KEY
    )
    journey_sizes = checkpoint_reliably(
        journeys.agg(F.count("*").alias("together")).filter("together > 1")
    )
    closed_df = join_lookup(closed_df, journey_sizes, _JOURNEY_KEY, ["bike_id"], "left")
    departure_rates = checkpoint_reliably(
        _compute_departure_rates(snapshots, absences_df)
    )
    closed_df = join_lookup(
        closed_df, departure_rates, _DEPARTURE_KEY, ["bike_id"]
    ).withColumns(_build_features())
    # Square-root weights stop frequent rentals from dominating the clusters and hiding rare causes.
    patterns = checkpoint_reliably(
        closed_df.groupBy(*_FEATURES).agg(F.sqrt(F.count("*")).alias("weight"))
    )
    clustered_df = with_named_groups(
        with_features(closed_df, _FEATURES),
        with_features(patterns, _FEATURES),
        num_clusters,
        _match_nearest_cause,
        "cause",
    )
    open_df = absences_df.filter("back_at IS NULL").withColumn(
        "cause", F.lit("still_away")
    )
    return (
        clustered_df.select(*absences_df.columns, "group_number", "cause")
        .unionByName(open_df, allowMissingColumns=True)
        .drop("has_motor", "is_located", "back_y", "back_x")
    )


def _compute_departure_rates(snapshots: DataFrame, absences_df: DataFrame) -> DataFrame:
    """For each snapshot followed by a departure, compute the share of other bikes that left too."""
    listed_counts = (
        snapshots.withColumnRenamed("system_update_time", "last_seen")
        .groupBy(*_DEPARTURE_KEY)
        .count()
    )
    departure_counts = absences_df.groupBy(*_DEPARTURE_KEY).agg(
        F.count("*").alias("gone")
    )
    rate = F.zeroifnull(F.try_divide(F.col("gone") - 1, F.col("count") - 1))
    return departure_counts.join(listed_counts, [*_DEPARTURE_KEY]).select(
        *_DEPARTURE_KEY, rate.alias("vanished_share")
    )


def _build_features() -> dict[str, Column]:
    """Build features in [0, 1], quantized to 0.1 to limit the distinct vectors to cluster.

    A bike without a motor is treated as ridden if it moved, unless it moved in a group of more
    than two bikes. Without a GPS fix, range loss is used as a proxy for movement.
    """
    van_score = clamp((F.zeroifnull("together") - 2) / (_VANLOAD_BIKES - 2), 0.0, 1.0)
    move_threshold = _SIGNIFICANT_MOVE_METERS * (
        1 + (_DROPOUT_PENALTY - 1) * F.col("vanished_share")
    )
    drain_score = F.col("range_drop") / move_threshold
    distance_score = F.col("moved_meters") / move_threshold
    move_score = F.when(F.col("is_located"), distance_score).otherwise(drain_score)
    raw_features = (
        move_score,
        F.when(F.col("has_motor"), drain_score).otherwise(
            F.least(move_score, 1 - van_score)
        ),
        -F.col("range_drop") / _SIGNIFICANT_RECHARGE_METERS,
        F.col("was_disabled").cast("double"),
        F.log(_LONG_ABSENCE_SNAPSHOTS, "missed_snapshots"),
    )
    return {
        name: F.round(clamp(value, 0.0, 1.0), 1)
        for name, value in zip(_FEATURES, raw_features)
    }


def _match_nearest_cause(centre: np.ndarray) -> str:
    return min(
        _CAUSE_PROTOTYPES, key=lambda prototype: np.linalg.norm(centre - prototype[1])
    )[0]
