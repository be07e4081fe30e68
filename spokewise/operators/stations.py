"""Station metrics. The feeds identify a station only by the ID on each parked bike's record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import hour_start, interval_to_seconds
from spokewise.functions.geo import (
    AXES,
    has_gps_fix,
    to_cartesian,
    cartesian_to_lat_lon,
)
from spokewise.functions.terms import sum_subtotals, is_available
from spokewise.model import SNAPSHOT_KEY
from spokewise.operators.skew import join_lookup
from spokewise.operators.timeline import find_departures
from spokewise.sources.scratch import checkpoint_reliably

STATION_KEY = ("system_id", "station_id")


def build_station_directory(df: DataFrame) -> DataFrame:
    """Return each station with the centroid of its bikes' GPS fixes and its peak bike count."""
    has_fix = has_gps_fix("lat", "lon")
    position = {
        axis: F.when(has_fix, value)
        for axis, value in to_cartesian("lat", "lon").items()
    }
    return (
        df.filter("station_id IS NOT NULL")
        .withColumns(position)
        .groupBy(*STATION_KEY, "system_update_time")
        .agg(F.count("*").alias("bikes"), *sum_subtotals(*AXES))
        .groupBy(*STATION_KEY)
        .agg(
            F.max("bikes").alias("max_bikes"),
            F.min("system_update_time").alias("first_seen"),
            F.max("system_update_time").alias("last_seen"),
            *sum_subtotals(*AXES),
        )
        .select(
            *STATION_KEY,
            *cartesian_to_lat_lon(),
            "max_bikes",
            "first_seen",
            "last_seen",
        )
    )


def compute_hourly_occupancy(df: DataFrame) -> DataFrame:
    """Aggregate available bikes per station for each hour in which its system has snapshots."""
    hour = hour_start("system_update_time").alias("hour_start")
    snapshot_counts = checkpoint_reliably(
        df.select(*SNAPSHOT_KEY)
        .distinct()
        .groupBy("system_id", hour)
        .agg(F.count("*").alias("snapshot_count"))
    )
    docked_bikes = df.filter("station_id IS NOT NULL")
    hourly_stock = (
        docked_bikes.filter(is_available())
        .groupBy(*STATION_KEY, "system_update_time")
        .agg(F.count("*").alias("stock"))
        .groupBy(*STATION_KEY, hour)
        .agg(
            F.sum("stock").alias("total_stock"),
            F.max("stock").alias("max_stock"),
            F.count("*").alias("stocked_snapshots"),
        )
    )
    stations = docked_bikes.select(*STATION_KEY).distinct()
    return (
        join_lookup(stations, snapshot_counts, ["system_id"], spread_by=["station_id"])
        .join(hourly_stock, [*STATION_KEY, "hour_start"], "left")
        .fillna(0)
        .select(
            *STATION_KEY,
            "hour_start",
            "snapshot_count",
            (F.col("total_stock") / F.col("snapshot_count")).alias("mean_stock"),
            "max_stock",
            (F.col("snapshot_count") - F.col("stocked_snapshots")).alias(
                "empty_snapshots"
            ),
        )
    )


def count_station_flows(df: DataFrame) -> DataFrame:
    """Count bike movements by origin and destination station; null means street parking."""
    away_seconds = interval_to_seconds(
        F.col("back_system_update_time") - F.col("system_update_time")
    )
    return (
        find_departures(df, "system_update_time", "station_id")
        .filter("back_seq IS NOT NULL")
        .groupBy(
            "system_id",
            F.col("station_id").alias("from_station_id"),
            F.col("back_station_id").alias("to_station_id"),
        )
        .agg(
            F.count("*").alias("move_count"),
            F.avg(away_seconds).alias("mean_away_seconds"),
        )
    )
