"""Jobs that search for free bikes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokewise.model import BIKE_SEARCHES, BIKES, STAGING
from spokewise.operators import searches
from spokewise.operators.requests import DEFAULT_SEARCH, Search, parse_searches
from spokewise.plans.common import STATE_TIME, new_export_folder
from spokewise.sources.exports import (
    serialize_free_bikes,
    write_search_results,
    write_free_bikes,
)
from spokewise.sources.tables import read_table


def _read_logged_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_searches(read_table(spark, data_dir, BIKE_SEARCHES))


def free_bikes_near(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = STATE_TIME,
    search: Search = DEFAULT_SEARCH,
) -> DataFrame:
    """Return recently freed rentable bikes near a point, nearest first, and export them as JSON."""
    nearby_bikes = searches.free_bikes_near(
        read_table(spark, data_dir, BIKES), now, search
    )
    ranked_bikes = searches.rank_by_distance(nearby_bikes)
    write_free_bikes(ranked_bikes, new_export_folder(spark, output_dir, "free_bikes"))
    return ranked_bikes


def free_bikes_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all rentable bikes as JSON records for the search page."""
    rentable = searches.get_rentable_with_distance(read_table(spark, data_dir, BIKES))
    write_free_bikes(rentable, new_export_folder(spark, output_dir, "free_bikes"))
    return serialize_free_bikes(rentable)


def answer_bike_searches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the bikes matching each logged search, and export them as JSON."""
    bikes = read_table(spark, data_dir, BIKES)
    results = searches.evaluate_searches(_read_logged_searches(spark, data_dir), bikes)
    write_search_results(results, new_export_folder(spark, output_dir, "answers"))
    return results


def nearest_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest rentable bikes for each logged search, with no distance limit."""
    bikes = read_table(spark, data_dir, BIKES)
    return searches.nearest_bikes(_read_logged_searches(spark, data_dir), bikes)


def search_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged search against the snapshots as of its request time."""
    snapshots = read_table(spark, data_dir, STAGING)
    return searches.replay_searches(_read_logged_searches(spark, data_dir), snapshots)


def search_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a nearby bike was picked up shortly after each logged search."""
    snapshots = read_table(spark, data_dir, STAGING)
    return searches.count_pickups_after_searches(
        _read_logged_searches(spark, data_dir), snapshots
    )


def bike_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other rentable bikes within walking distance of each rentable bike."""
    return searches.count_neighbours(read_table(spark, data_dir, BIKES))
