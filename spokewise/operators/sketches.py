"""Approximate aggregations using mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import hour_start
from spokewise.model import BIKE_KEY
from spokewise.operators.flows import ROUTE, routed

# HyperLogLog with 2 ** 14 registers: a standard error of 0.8 percent in at most 16 KB.
_HLL_LG_CONFIG_K = 14
_ROLLUP_SCOPES = {"system": ["system_id"], "hour": ["hour_start"], "all": []}


def build_bike_sketches(df: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the distinct bikes per system and hour."""
    hour = hour_start("system_update_time").alias("hour_start")
    return df.groupBy("system_id", hour).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64(*BIKE_KEY), _HLL_LG_CONFIG_K).alias("sketch"),
    )


def merged(sketches: DataFrame, *keys: str) -> DataFrame:
    """Union the sketches and sum their row counts, grouped by `keys`."""
    return sketches.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_active_bikes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bike counts for the 'system_hour', 'system', 'hour' and 'all' scopes."""
    report = sketches.select(F.lit("system_hour").alias("report_scope"), "*")
    for scope, keys in _ROLLUP_SCOPES.items():
        rollup = merged(
            sketches.withColumn("report_scope", F.lit(scope)), "report_scope", *keys
        )
        report = report.unionByName(rollup, allowMissingColumns=True)
    return report.withColumn("approx_bikes", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def estimate_frequent_routes(trips: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Estimate which routes account for at least `min_share` of their system's trips.

    Routes below half of `min_share` are never returned. Each task keeps a frequent-items sketch
    per system instead of a count for every route. The sketch is sized to keep the error below a
    quarter of `min_share`.
    """
    k = round(2 / min_share)
    max_tracked = round(20 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.concat_ws(" ", *ROUTE), F.lit(k), F.lit(max_tracked)
    )
    cells = F.split("item", " ").cast("array<bigint>")
    return (
        routed(trips)
        .groupBy("system_id")
        .agg(F.count("*").alias("system_trips"), top_k.alias("top"))
        .select("system_id", "system_trips", F.inline("top"))
        .filter(F.col("count") >= F.col("system_trips") * (0.75 * min_share))
        .select(
            "system_id",
            *(cells[index].alias(name) for index, name in enumerate(ROUTE)),
            F.col("count").alias("approx_trips"),
            "system_trips",
        )
    )
