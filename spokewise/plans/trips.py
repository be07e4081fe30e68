"""Jobs that analyse individual trips and each bike's trip sequence."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.functions.geo import register_distance_function
from spokewise.model import TRIPS, Table
from spokewise.operators import trips
from spokewise.plans.common import open_store
from spokewise.session import run_concurrently
from spokewise.sources.scratch import checkpoint_reliably
from spokewise.sources.tables import read_table

CLEAN_TRIPS = Table("clean_trips", TRIPS.types)
QUARANTINED_TRIPS = Table("quarantined_trips", {**TRIPS.types, "verdict": "string"})


def latest_trip_per_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's latest trip, which is the one its next return would close."""
    return trips.get_latest_trips(read_table(spark, data_dir, TRIPS))


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip duration and distance in three units, and register `calculate_distance`."""
    register_distance_function(spark)
    return trips.compute_trip_distances(read_table(spark, data_dir, TRIPS))


def trip_quality_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid trips to the clean table, quarantine the rest, and return each trip's verdict."""
    classified = checkpoint_reliably(
        trips.with_verdicts(read_table(spark, data_dir, TRIPS))
    )
    with open_store(spark, data_dir, output_dir).change() as txn:
        run_concurrently(
            spark,
            lambda: txn.replace(CLEAN_TRIPS, classified.filter("verdict = 'ok'")),
            lambda: txn.replace(
                QUARANTINED_TRIPS, classified.filter("verdict != 'ok'")
            ),
        )
    return classified.select(*TRIPS.key, "verdict")


def relocations_between_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bike relocations between the end of one trip and the start of the next."""
    return trips.find_relocations(read_table(spark, data_dir, TRIPS))


def bike_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bike's rental time per day without double-counting overlapping trips."""
    return trips.daily_utilization(read_table(spark, data_dir, TRIPS))


def trip_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive trips separated by short stops into journeys."""
    return trips.chains(read_table(spark, data_dir, TRIPS))


def bike_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bike's cumulative distance, and flag trips after which a service is due."""
    return trips.odometers(read_table(spark, data_dir, TRIPS))
