"""Streaming aggregations that accept out-of-order rows and never drop late data.

Spark's state store holds the running aggregates. Each batch appends only the updated groups, and
`read_latest_aggregates` reads the latest row per group. Compaction drops superseded rows.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import hour_start
from spokewise.functions.terms import (
    sum_subtotals,
    is_available,
    is_closed,
    trip_km,
    trip_seconds,
)
from spokewise.model import Table
from spokewise.sources.store import Transaction, Version
from spokewise.streaming.runner import StreamTarget

HOURLY_AVAILABILITY = Table(
    "hourly_availability",
    {
        "system_id": "string",
        "hour_start": "timestamp_ntz",
        "snapshot_count": "bigint",
        "bike_count": "bigint",
        "mean_available": "double",
        "mean_range_meters": "double",
    },
    key=("system_id", "hour_start"),
)
USAGE_WINDOWS = Table(
    "usage_windows",
    {
        "system_id": "string",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "total_trip_count": "bigint",
        "total_seconds": "double",
        "total_distance": "double",
    },
    key=("system_id", "window_start"),
)


def track_hourly_availability(rows: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Incrementally update `hourly_availability` from a stream of staged rows.

    Streaming does not support distinct counts. An hour has few snapshot times, so they are
    collected into a set. It can have millions of bikes, so those are deduplicated and then counted.
    """
    group_keys = HOURLY_AVAILABILITY.key
    rows = rows.withColumn("hour_start", hour_start("system_update_time"))
    distinct_bikes_df = rows.select(*group_keys, "bike_id").dropDuplicates()
    positive_range = F.when(
        F.col("current_range_meters") > 0, F.col("current_range_meters")
    )
    readings_df = rows.select(
        *group_keys,
        "system_update_time",
        is_available().alias("available"),
        positive_range.alias("range")
    )
    snapshot_count = F.array_size(F.collect_set("system_update_time")).cast("bigint")
    aggregates_df = (
        distinct_bikes_df.unionByName(readings_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            snapshot_count.alias("snapshot_count"),
            F.count("bike_id").alias("bike_count"),
            (F.count_if("available") / snapshot_count).alias("mean_available"),
            F.avg("range").alias("mean_range_meters"),
        )
    )
    return _start_update_stream(aggregates_df, target, HOURLY_AVAILABILITY)


def track_usage_windows(
    trips: DataFrame,
    target: StreamTarget,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain sliding-window totals of closed trips in `usage_windows` as trips arrive."""
    measures = {"total_seconds": trip_seconds(), "total_distance": trip_km()}
    aggregates_df = (
        trips.filter(is_closed())
        .withColumns(measures)
        .groupBy("system_id", F.window("start_time", length, slide))
        .agg(F.count("*").alias("total_trip_count"), *sum_subtotals(*measures))
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    return _start_update_stream(aggregates_df, target, USAGE_WINDOWS)


def read_latest_aggregates(version: Version, table: Table) -> DataFrame:
    """Return the latest row for each group in one of this module's tables."""
    revision_rank = F.row_number().over(
        Window.partitionBy(*table.key).orderBy(F.desc("revision"))
    )
    updates_df = version.read(_get_updates_table(table))
    return (
        updates_df.withColumn("age", revision_rank)
        .filter("age = 1")
        .select(*table.columns)
    )


def _get_updates_table(table: Table) -> Table:
    return replace(table, types={**table.types, "revision": "int"})


def _start_update_stream(
    aggregates_df: DataFrame, target: StreamTarget, table: Table
) -> StreamingQuery:
    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        updates_table = _get_updates_table(table)
        revision = F.lit(txn.number)
        txn.append(updates_table, batch_df.withColumn("revision", revision))
        if target.is_compaction_due(txn):
            txn.replace(
                updates_table,
                read_latest_aggregates(txn, table).withColumn("revision", revision),
            )

    return target.start(aggregates_df, process_batch, mode="update")
