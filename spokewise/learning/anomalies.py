"""Score trip anomalies by surprisal, given the system, vehicle type, location and time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import interval_to_seconds, timestamp_literal
from spokewise.functions.columns import explode_rows, sum_columns
from spokewise.functions.geo import map_cell
from spokewise.functions.terms import (
    is_closed,
    has_valid_endpoints,
    has_positive_duration,
    trip_km,
)
from spokewise.model import BIKE_KEY, TRIPS
from spokewise.operators.skew import join_lookup
from spokewise.sources.scratch import checkpoint_reliably

# Scored against the median and interquartile range for the same system and vehicle type.
_NUMERIC_FEATURES = ("duration", "distance", "speed")
# Scored by the frequency of each value among the system's trips.
_CATEGORICAL_FEATURES = ("start_place", "end_place", "start_hour")

_IQR_PER_STDDEV = 1.349
_MIN_STDDEV = 0.1
_DEGREES_OF_FREEDOM = 8
_TRACKER_FAULT_SURPRISAL = 15.0


def score_anomalies(trips: DataFrame, bikes: DataFrame, now: datetime) -> DataFrame:
    """Return each trip's `anomaly_score` (total surprisal in nats) and its largest contributor.

    An open trip whose bike is still absent is treated as lasting until `now`, so a stolen bike's
    score increases over time.
    """
    features_df = checkpoint_reliably(_build_trip_features(trips, bikes, now))
    quartile_exprs = (
        F.approx_percentile(feature, [0.25, 0.5, 0.75], 500).alias(f"{feature}_norm")
        for feature in _NUMERIC_FEATURES
    )
    quartiles = checkpoint_reliably(
        features_df.groupBy("system_id", "vehicle").agg(*quartile_exprs)
    )
    scored_df = join_lookup(
        features_df, quartiles, ["system_id", "vehicle"], spread_by=TRIPS.key
    )
    category_surprisals = _compute_category_surprisals(features_df)
    for category in _CATEGORICAL_FEATURES:
        lookup_df = category_surprisals.filter(F.col("category") == category).select(
            "system_id",
            F.col("value").alias(category),
            F.col("rarity").alias(f"{category}_rarity"),
        )
        scored_df = join_lookup(
            scored_df, lookup_df, ["system_id", category], spread_by=TRIPS.key
        )
    surprisals = {
        "tracker_fault": F.when(F.col("is_faulty"), _TRACKER_FAULT_SURPRISAL).otherwise(
            0.0
        ),
        **{feature: _numeric_surprisal(feature) for feature in _NUMERIC_FEATURES},
        **{category: F.col(f"{category}_rarity") for category in _CATEGORICAL_FEATURES},
    }
    contributions = (
        F.struct(F.col(name).alias("nats"), F.lit(name).alias("reason"))
        for name in surprisals
    )
    return scored_df.withColumns(surprisals).select(
        *TRIPS.key,
        sum_columns(map(F.col, surprisals)).alias("anomaly_score"),
        F.greatest(*contributions).reason.alias("main_reason"),
    )


def _build_trip_features(
    trips: DataFrame, bikes: DataFrame, now: datetime
) -> DataFrame:
    is_still_absent = ~F.col("is_free") & (
        F.col("last_reported") <= F.col("start_time")
    )
    effective_end_time = F.coalesce(
        "end_time", F.when(is_still_absent, timestamp_literal(now))
    )
    elapsed = interval_to_seconds(effective_end_time - F.col("start_time"))
    hours = F.when(elapsed > 0, elapsed / 3600)
    km = F.when(has_valid_endpoints(), trip_km())
    end_coords = F.coalesce("end_lat", "start_lat"), F.coalesce("end_lon", "start_lon")
    bike_states = bikes.select(*BIKE_KEY, "vehicle_type_id", "is_free", "last_reported")
    # The offsets stop the log transform from exaggerating small durations, distances and speeds.
    return trips.join(bike_states, [*BIKE_KEY], "left").select(
        *TRIPS.key,
        F.coalesce("vehicle_type_id", F.lit("")).alias("vehicle"),
        (is_closed() & ~(has_valid_endpoints() & has_positive_duration())).alias(
            "is_faulty"
        ),
        F.log(hours * 60 + 1).alias("duration"),
        F.log(km + 1).alias("distance"),
        F.log(km / hours + 5).alias("speed"),
        F.xxhash64(map_cell("start_lat"), map_cell("start_lon")).alias("start_place"),
        F.xxhash64(*map(map_cell, end_coords)).alias("end_place"),
        F.hour("start_time").cast("bigint").alias("start_hour"),
    )


def _numeric_surprisal(feature: str) -> Column:
    """Return the negative log-likelihood relative to the median, under Student's t distribution."""
    q1, median, q3 = (F.col(f"{feature}_norm")[i] for i in range(3))
    robust_stddev = F.greatest((q3 - q1) / _IQR_PER_STDDEV, F.lit(_MIN_STDDEV))
    z_squared = F.pow((F.col(feature) - median) / robust_stddev, 2)
    return F.zeroifnull(
        F.log1p(z_squared / _DEGREES_OF_FREEDOM) * (_DEGREES_OF_FREEDOM + 1) / 2
    )


def _compute_category_surprisals(features_df: DataFrame) -> DataFrame:
    """Compute each categorical value's surprisal in excess of the system's mean, in nats."""
    unpivot_expr = explode_rows(
        ("category", "value"), *((F.lit(name), name) for name in _CATEGORICAL_FEATURES)
    )
    group_keys = ["system_id", "category"]
    counts = checkpoint_reliably(
        features_df.select("system_id", unpivot_expr)
        .groupBy(*group_keys, "value")
        .count()
    )
    mean_log_count = F.sum(F.col("count") * F.log("count")) / F.sum("count")
    baselines = checkpoint_reliably(
        counts.groupBy(*group_keys).agg(mean_log_count.alias("typical"))
    )
    return join_lookup(counts, baselines, group_keys, spread_by=["value"]).withColumn(
        "rarity", F.greatest(F.col("typical") - F.log("count"), F.lit(0.0))
    )
