"""Jobs that aggregate usage by bike and system."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.model import BIKES, STATS_REQUESTS, TRIPS
from spokewise.operators import quantiles, statistics, usage
from spokewise.operators.requests import DEFAULT_HOUR_WINDOW, parse_stats_requests
from spokewise.plans.common import STATE_TIME, new_export_folder, open_store
from spokewise.sources.exports import write_statistics
from spokewise.sources.tables import read_table, infer_table


def bike_statistics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = STATE_TIME,
    hour_window: float = DEFAULT_HOUR_WINDOW,
    system_id: str | None = None,
    bike_id: str | None = None,
) -> DataFrame:
    """Report trailing distance, rental time and trip count per bike and overall; export as JSON."""
    trips = read_table(spark, data_dir, TRIPS)
    report = statistics.build_statistics_report(
        trips, now, hour_window, system_id, bike_id
    )
    write_statistics(report, new_export_folder(spark, output_dir, "statistics"))
    return report


def answer_stats_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every logged statistics request."""
    requests = parse_stats_requests(read_table(spark, data_dir, STATS_REQUESTS))
    return statistics.evaluate_stats_requests(
        requests, read_table(spark, data_dir, TRIPS)
    )


def usage_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily usage per system with rollups, overwriting the affected date partitions."""
    trips = read_table(spark, data_dir, TRIPS)
    daily = usage.daily_usage(trips).hint("rebalance", "trip_date")
    with open_store(spark, data_dir, output_dir).change() as txn:
        stored_daily = txn.write_parts(
            infer_table("daily_usage", daily), daily, F.col("trip_date")
        )
    return usage.with_rollup_totals(stored_daily, trips)


def trailing_usage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each system's trailing 24-hour totals as of every hour boundary."""
    return usage.compute_hourly_trailing_totals(read_table(spark, data_dir, TRIPS))


def top_bikes_per_system(
    spark: SparkSession, data_dir: str, now: datetime = STATE_TIME
) -> DataFrame:
    """Return each system's top ten bikes by distance over the last week."""
    return usage.get_top_bikes(read_table(spark, data_dir, TRIPS), now)


def usage_by_plan_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by pricing plan and vehicle type for billing."""
    trips = read_table(spark, data_dir, TRIPS)
    bikes = read_table(spark, data_dir, BIKES)
    return usage.aggregate_by_plan_and_type(trips, bikes)


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each system's mean number of trip starts for every hour of the week."""
    return usage.compute_weekly_profile(read_table(spark, data_dir, TRIPS))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak number of concurrent trips for fleet sizing."""
    return usage.compute_daily_peak_concurrency(read_table(spark, data_dir, TRIPS))


def trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of trip duration and distance per system."""
    return quantiles.compute_exact_percentiles(read_table(spark, data_dir, TRIPS))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of trip duration and distance per day and overall."""
    return quantiles.estimate_quantiles(read_table(spark, data_dir, TRIPS))
