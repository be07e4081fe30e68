"""Spatial clustering of parked bikes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.columns import sum_columns
from spokewise.functions.geo import AXES, has_gps_fix, to_cartesian, distance_meters
from spokewise.model import BIKE_KEY
from spokewise.operators.components import with_component_totals
from spokewise.operators.proximity import JoinCriteria, join_sites_within_radius
from spokewise.operators.skew import join_lookup
from spokewise.sources.scratch import checkpoint_reliably

_CUBE_COLUMNS = tuple(f"cube_{axis}" for axis in AXES)
# Linked bikes are at most two cubes apart, so blocks of four cubes need two lookups per axis.
_MAX_CUBE_OFFSET = 2
_CUBES_PER_BLOCK = 4
_ROUNDING_TOLERANCE_METERS = 1


def cluster_parked_bikes(bikes: DataFrame, link_meters: float = 100) -> DataFrame:
    """Cluster each system's free bikes by single linkage, with links of at most `link_meters`.

    Space is divided into cubes small enough that all bikes in a cube are linked. The graph's nodes
    are cubes rather than bikes, and each has a fixed number of possible neighbours, so dense
    hotspots add no candidate pairs.
    """
    cube_size = 0.99 * link_meters / math.sqrt(3)
    parked = (
        bikes.filter(F.col("is_free") & has_gps_fix("lat", "lon"))
        .withColumns(to_cartesian("lat", "lon"))
        .withColumns(
            {f"cube_{axis}": F.floor(F.col(axis) / cube_size) for axis in AXES}
        )
        .withColumn("node", F.concat_ws(" ", "system_id", *_CUBE_COLUMNS))
    )
    cubes = checkpoint_reliably(
        parked.groupBy("node", "system_id", *_CUBE_COLUMNS).agg(
            F.min("bike_id").alias("first_bike"),
            F.count("*").alias("bike_count"),
            F.min(F.struct("lat", "lon")).alias("sample"),
            *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        )
    )
    cube_clusters = with_component_totals(
        cubes.select("node", "first_bike", "bike_count"),
        _find_linked_cube_pairs(
            _find_candidate_cube_pairs(cubes, link_meters), parked, link_meters
        ),
        F.min("first_bike").alias("cluster_id"),
        F.sum("bike_count").alias("cluster_size"),
    )
    clustered = join_lookup(parked, cube_clusters, ["node"], spread_by=["bike_id"])
    return clustered.select(*BIKE_KEY, "cluster_id", "cluster_size")


def _find_candidate_cube_pairs(cubes: DataFrame, link_meters: float) -> DataFrame:
    """Find cube pairs that may be linked. Comparing one sample bike per cube confirms most."""
    left = cubes.select("system_id", F.struct("*").alias("one"))
    right = cubes.select("system_id", F.struct("*").alias("other"))
    for column in _CUBE_COLUMNS:
        first_block, last_block = (
            F.floor((F.col(f"one.{column}") + offset) / _CUBES_PER_BLOCK)
            for offset in (-_MAX_CUBE_OFFSET, _MAX_CUBE_OFFSET)
        )
        left = left.withColumn(column, F.explode(F.sequence(first_block, last_block)))
        right = right.withColumn(
            column, F.floor(F.col(f"other.{column}") / _CUBES_PER_BLOCK)
        )
    a, b = F.col("one"), F.col("other")
    bbox_gaps = (
        F.greatest(
            a[f"low_{x}"] - b[f"high_{x}"], b[f"low_{x}"] - a[f"high_{x}"], F.lit(0.0)
        )
        for x in AXES
    )
    is_confirmed = (
        distance_meters(a.sample.lat, a.sample.lon, b.sample.lat, b.sample.lon)
        <= link_meters
    )
    return checkpoint_reliably(
        left.join(right, ["system_id", *_CUBE_COLUMNS])
        .filter(a.node < b.node)
        .filter(
            F.sqrt(sum_columns(gap * gap for gap in bbox_gaps))
            <= link_meters + _ROUNDING_TOLERANCE_METERS
        )
        .select(a.node.alias("a"), b.node.alias("b"), is_confirmed.alias("is_sure"))
    )


def _find_linked_cube_pairs(
    pairs: DataFrame, parked: DataFrame, link_meters: float
) -> DataFrame:
    """Return the pairs already confirmed, plus those confirmed by a nearest-neighbour search."""
    positions = parked.select("node", "lat", "lon").distinct()
    probes = (
        pairs.filter("NOT is_sure")
        .join(positions.toDF("a", "lat", "lon"), "a")
        .withColumn("radius", F.lit(link_meters + _ROUNDING_TOLERANCE_METERS))
    )
    sites = positions.toDF("b", "site_lat", "site_lon").withColumn("weight", F.lit(1))
    nearest = join_sites_within_radius(probes, sites, JoinCriteria(on=["b"]), nearest=1)
    confirmed = (
        nearest.filter(F.col("distance") <= link_meters).select("a", "b").distinct()
    )
    return pairs.filter("is_sure").select("a", "b").union(confirmed)
