"""Geospatial jobs for trip flows, parking and field operations planning."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokewise.model import BIKES, TRIPS
from spokewise.operators import (
    depots,
    flow_rank,
    flows,
    parking,
    rebalancing,
    sketches,
    swap_tours,
)
from spokewise.plans.common import WEEK_BEFORE
from spokewise.sources.tables import read_table


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each system's origin-destination matrix between grid cells."""
    return flows.origin_destination(read_table(spark, data_dir, TRIPS))


def cell_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net bike flow per grid cell and hour of day."""
    return flows.net_flows(read_table(spark, data_dir, TRIPS))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each system's most frequent routes using a fixed-size sketch."""
    return sketches.estimate_frequent_routes(read_table(spark, data_dir, TRIPS))


def service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each system's service area into zones connected by regular trips."""
    return flows.zones(read_table(spark, data_dir, TRIPS))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stationary distribution of each system's bikes from historical trip flows."""
    return flow_rank.compute_stationary_distribution(read_table(spark, data_dir, TRIPS))


def parking_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster free bikes by location to find parking hotspots and informal stations."""
    return parking.cluster_parked_bikes(read_table(spark, data_dir, BIKES))


def depot_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place up to four depots per system at the cluster centroids of trip destinations."""
    return depots.compute_depot_sites(read_table(spark, data_dir, TRIPS))


def rebalancing_moves(
    spark: SparkSession, data_dir: str, since: datetime = WEEK_BEFORE
) -> DataFrame:
    """Plan short van moves that offset the net flow of bikes between cells since a given time."""
    return rebalancing.plan_moves(
        rebalancing.compute_surpluses(read_table(spark, data_dir, TRIPS), since)
    )


def battery_swap_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan short van tours that visit each system's low-battery bikes."""
    return swap_tours.plan_swap_tours(read_table(spark, data_dir, BIKES))
