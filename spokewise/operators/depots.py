"""Depot site selection with spherical k-means, for all systems at once."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.columns import sum_columns
from spokewise.functions.geo import (
    AXES,
    EARTH_RADIUS_METERS,
    cell_centre,
    has_gps_fix,
    to_cartesian,
    map_cell,
    cartesian_to_lat_lon,
)
from spokewise.functions.terms import sum_subtotals, is_closed
from spokewise.operators.skew import join_lookup, split_by_key_size
from spokewise.sources.scratch import checkpoint_reliably

_SITE_KEY = ["system_id", "site_number"]
_SITES_SCHEMA = "system_id string, site_number int, x double, y double, z double, point_count bigint"
# Distance differences below this are floating-point error, and count as a tie.
_TIE_TOLERANCE_METERS = 1e-8


def compute_depot_sites(
    trips: DataFrame,
    sites_per_system: int = 4,
    iterations: int = 10,
    max_points_per_task: int = 250_000,
) -> DataFrame:
    """Cluster each system's trip end points, seeding the centroids from its busiest cells.

    Each iteration assigns every point to its nearest site, and moves every site to the centroid of
    its points. A system with at most `max_points_per_task` distinct points is clustered in a single
    task. Larger systems use one join and one aggregation per iteration.
    """
    points = (
        trips.where(is_closed() & has_gps_fix("end_lat", "end_lon"))
        .groupBy("system_id", "end_lat", "end_lon")
        .agg(F.count("*").alias("point_count"))
        .withColumns(to_cartesian("end_lat", "end_lon"))
    )
    small_systems, large_systems = split_by_key_size(
        points, "system_id", max_points_per_task, AXES
    )

    def cluster_system(
        system_points: pd.DataFrame, system_sites: pd.DataFrame
    ) -> pd.DataFrame:
        return _run_local_kmeans(system_points, system_sites, iterations)

    # `toDF` assigns new column ids; without it, the two sides of the cogroup are ambiguous to Spark.
    initial_centroids = (
        _init_centroids(small_systems, sites_per_system)
        .toDF(*_SITE_KEY, *AXES)
        .groupBy("system_id")
    )
    sites = (
        small_systems.groupBy("system_id")
        .cogroup(initial_centroids)
        .applyInPandas(cluster_system, _SITES_SCHEMA)
    )
    if large_systems is not None:
        large_systems = checkpoint_reliably(large_systems)
        centroids = _init_centroids(large_systems, sites_per_system)
        for _ in range(iterations):
            centroids = _update_centroids(large_systems, checkpoint_reliably(centroids))
        sites = sites.unionByName(centroids)
    return sites.select(*_SITE_KEY, *cartesian_to_lat_lon(), "point_count")


def _init_centroids(points: DataFrame, num_centroids: int) -> DataFrame:
    rank_window = Window.partitionBy("system_id").orderBy(
        F.desc("point_count"), "north", "east"
    )
    cell_columns = map_cell("end_lat").alias("north"), map_cell("end_lon").alias("east")
    return (
        points.groupBy("system_id", *cell_columns)
        .agg(*sum_subtotals("point_count"))
        .withColumn("site_number", F.row_number().over(rank_window))
        .where(F.col("site_number") <= num_centroids)
        .withColumns(to_cartesian(cell_centre("north"), cell_centre("east")))
        .select(*_SITE_KEY, *AXES)
    )


def _run_local_kmeans(
    points: pd.DataFrame, sites: pd.DataFrame, iterations: int
) -> pd.DataFrame:
    sites = sites.sort_values("site_number")
    coords = points[[*AXES]].to_numpy()
    weights = points["point_count"].to_numpy()
    centroids = sites[[*AXES]].to_numpy(copy=True)
    for _ in range(iterations):
        distances = np.array(
            [np.linalg.norm(coords - centroid, axis=1) for centroid in centroids]
        )
        nearest = (distances <= distances.min(axis=0) + _TIE_TOLERANCE_METERS).argmax(
            axis=0
        )
        assigned_weights = (nearest == np.arange(len(centroids))[:, None]) * weights
        weighted_sums = assigned_weights @ coords
        norms = np.linalg.norm(weighted_sums, axis=1, keepdims=True)
        np.divide(
            weighted_sums * EARTH_RADIUS_METERS, norms, out=centroids, where=norms > 0
        )
    return sites.assign(
        **dict(zip(AXES, centroids.T)), point_count=assigned_weights.sum(axis=1)
    )


def _update_centroids(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Run one k-means iteration. Points are pre-aggregated per site before any shuffle."""

    def norm(components: list[Column]) -> Column:
        return F.sqrt(sum_columns(F.pow(component, 2) for component in components))

    sorted_sites = F.sort_array(F.collect_list(F.struct("site_number", *AXES)))
    sites_by_system = sites.groupBy("system_id").agg(sorted_sites.alias("sites"))
    distances = F.transform(
        "sites", lambda site: norm([F.col(axis) - site[axis] for axis in AXES])
    )
    is_nearest = F.transform(
        "gaps", lambda distance: distance <= F.array_min("gaps") + _TIE_TOLERANCE_METERS
    )
    weighted_sums = (
        join_lookup(points, sites_by_system, ["system_id"], spread_by=AXES)
        .withColumn("gaps", distances)
        .withColumn("site_number", F.array_position(is_nearest, True).cast("int"))
        .groupBy(*_SITE_KEY)
        .agg(
            *(
                F.sum(F.col(axis) * F.col("point_count")).alias(f"pull_{axis}")
                for axis in AXES
            ),
            *sum_subtotals("point_count"),
        )
    )
    scale = F.try_divide(
        F.lit(EARTH_RADIUS_METERS), norm([F.col(f"pull_{a}") for a in AXES])
    )
    return (
        sites.drop("point_count")
        .join(weighted_sums, _SITE_KEY, "left")
        .select(
            *_SITE_KEY,
            *(
                F.coalesce(F.col(f"pull_{axis}") * scale, axis).alias(axis)
                for axis in AXES
            ),
            F.zeroifnull("point_count").alias("point_count"),
        )
    )
