"""Jobs that report on fleet status and health."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spokewise.model import BIKES, STAGING, TRIPS
from spokewise.operators import fleet, sketches, stations
from spokewise.plans.common import STATE_TIME, open_store
from spokewise.sources.tables import read_table
from spokewise.workflows.archives import update_bike_sketches


def snapshot_at_time(
    spark: SparkSession,
    data_dir: str,
    time: datetime = STATE_TIME + timedelta(hours=8.5),
) -> DataFrame:
    """Return the bikes listed by each system as of `time`."""
    return fleet.get_snapshot_as_of(read_table(spark, data_dir, STAGING), time)


def availability_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet availability per snapshot, flagging drops too large to be real trips."""
    return fleet.compute_availability(read_table(spark, data_dir, STAGING))


def station_occupancy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rentable bike counts per station and hour, and how often the station was empty."""
    return stations.compute_hourly_occupancy(read_table(spark, data_dir, STAGING))


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each station's location and observed capacity, which no feed table provides."""
    return stations.build_station_directory(read_table(spark, data_dir, STAGING))


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike moves between stations and street parking, which the trips table omits."""
    return stations.count_station_flows(read_table(spark, data_dir, STAGING))


def id_rotation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect systems that appear to rotate bike ids after each trip, so trips never close."""
    snapshots = read_table(spark, data_dir, STAGING)
    bikes = read_table(spark, data_dir, BIKES)
    return fleet.detect_id_rotation(snapshots, bikes)


def state_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies between the bikes and trips tables."""
    bikes = read_table(spark, data_dir, BIKES)
    trips = read_table(spark, data_dir, TRIPS)
    return fleet.find_state_inconsistencies(bikes, trips)


def bikes_needing_attention(
    spark: SparkSession, data_dir: str, now: datetime = STATE_TIME
) -> DataFrame:
    """List missing, idle, disabled and low-battery bikes for the field crew."""
    return fleet.find_bikes_needing_attention(read_table(spark, data_dir, BIKES), now)


def approx_active_bikes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store sketches of listed bikes per system and hour, and estimate distinct bikes from them."""
    with open_store(spark, data_dir, output_dir).change() as txn:
        bike_sketches = update_bike_sketches(txn, read_table(spark, data_dir, STAGING))
    return sketches.estimate_active_bikes(bike_sketches)
