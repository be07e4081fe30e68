"""Merge and purge the staging table.

The store retains the version preceding each merge, including the staged input rows. When a snapshot
arrives after newer ones from its system were merged, only that system is rolled back to a retained
version, and its subsequent snapshots are replayed in event-time order.
"""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import interval_to_micros, timestamp_literal
from spokewise.model import BIKES, SNAPSHOT_KEY, STAGING, TRIPS, Table
from spokewise.operators.gate import advance_watermarks
from spokewise.operators.merge import build_merge_timeline
from spokewise.operators.skew import join_lookup
from spokewise.operators.timeline import sentinel_snapshot_time
from spokewise.session import run_concurrently
from spokewise.sources.scratch import checkpoint_reliably
from spokewise.sources.store import Transaction, Store, Version
from spokewise.workflows.state import (
    LATE_ROWS,
    SYSTEM_WATERMARKS,
    apply_snapshots,
    read_trips,
    split_at_watermarks,
)

_log = logging.getLogger(__name__)

# One row per snapshot per merge, so replayed snapshots appear more than once.
MERGED_SNAPSHOTS = Table("merged_snapshots", SYSTEM_WATERMARKS.types)


def merge_staging(
    store: Store, cutoff: datetime | None = None, *, with_trips: bool = True
) -> None:
    """Merge and purge staged snapshots up to `cutoff` in one commit, leaving the rest pending.

    The result does not depend on how snapshots are batched across runs. Already merged rows go to
    `late_rows`. So do rows that predate the last change to bikes or trips by another type of job,
    since merging them would undo that change.
    """
    base_version = store.current()
    is_due = _cutoff_condition(cutoff)
    staged = base_version.read(STAGING)
    rows = staged.filter(is_due)
    if not base_version.folders(STAGING) or (cutoff and rows.isEmpty()):
        return
    store.keep(base_version)
    with store.change() as change:
        if base_version.merges and not _is_unchanged_since_merge(store, base_version):
            change.merges.clear()
        if change.folders(SYSTEM_WATERMARKS):
            late_rows, rows = split_at_watermarks(change, rows)
            if not late_rows.isEmpty():
                rows = rows.unionByName(
                    _roll_back_for_late_rows(
                        store, change, checkpoint_reliably(late_rows)
                    )
                )
        change.merges.append(
            {"commit": change.number, "until": cutoff and cutoff.isoformat()}
        )
        timeline = build_merge_timeline(rows, change.read(BIKES))

        def record_merged_snapshots() -> None:
            snapshots = timeline.filter(
                F.col("system_update_time") > sentinel_snapshot_time()
            )
            watermarks = advance_watermarks(
                change.read(SYSTEM_WATERMARKS), snapshots, "system_id"
            )
            change.append(MERGED_SNAPSHOTS, snapshots)
            change.replace(SYSTEM_WATERMARKS, watermarks)

        def purge_processed_rows() -> None:
            change.clear(STAGING)
            if cutoff:
                change.append(STAGING, staged.filter(~is_due))

        run_concurrently(
            store.spark,
            lambda: apply_snapshots(
                change, rows, with_trips=with_trips, timeline=timeline
            ),
            record_merged_snapshots,
            purge_processed_rows,
        )


def get_system_status(version: Version) -> DataFrame:
    """Return merge progress, staging backlog, and bike and trip metrics for each system."""
    # Use a decimal: trips that start in 1970 due to a faulty clock would overflow a 64-bit sum.
    duration = interval_to_micros(F.col("end_time") - F.col("start_time")).cast(
        "decimal(20, 0)"
    )
    time_col = SNAPSHOT_KEY[1]

    def aggregate_by_system(df: DataFrame, **metrics: Column) -> DataFrame:
        return df.groupBy("system_id").agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )

    summaries = (
        aggregate_by_system(
            version.read(MERGED_SNAPSHOTS),
            merged_until=F.max(time_col),
            merged_snapshots=F.count_distinct(time_col),
        ),
        aggregate_by_system(
            version.read(STAGING),
            held_snapshots=F.count_distinct(time_col),
            held_rows=F.count("*"),
        ),
        aggregate_by_system(
            version.read(BIKES),
            bike_count=F.count("*"),
            free_bikes=F.count_if("is_free"),
        ),
        aggregate_by_system(
            read_trips(version),
            trip_count=F.count("*"),
            open_trips=F.count_if(F.isnull("end_time")),
            closed_seconds=F.sum(duration).cast("double") / 1e6,
        ),
    )
    return reduce(
        lambda left, right: left.join(right, "system_id", "full"), summaries
    ).fillna(0)


def purge_staging(store: Store, cutoff: datetime) -> DataFrame:
    """Delete staged snapshots up to `cutoff` and return purged and pending counts per system."""
    is_processed = _cutoff_condition(cutoff)
    with store.change() as change:
        staged = change.read(STAGING)
        change.replace(STAGING, staged.filter(~is_processed))

    def count_by_system(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("system_id").agg(
            F.count_distinct("system_update_time").alias(f"{prefix}_snapshots"),
            F.count("*").alias(f"{prefix}_rows"),
            F.min("system_update_time").alias("next_snapshot"),
        )

    purged = count_by_system(staged.filter(is_processed), "purged").drop(
        "next_snapshot"
    )
    pending = count_by_system(store.current().read(STAGING), "pending")
    return purged.join(pending, "system_id", "full").fillna(0)


def _cutoff_condition(cutoff: datetime | None) -> Column:
    return (
        F.col("system_update_time") <= timestamp_literal(cutoff)
        if cutoff
        else F.lit(True)
    )


def _is_unchanged_since_merge(store: Store, version: Version) -> bool:
    merge_version = store.version(version.merges[-1]["commit"])
    return all(
        version.folders(table) == merge_version.folders(table)
        for table in (BIKES, TRIPS)
    )


def _roll_back_for_late_rows(
    store: Store, change: Transaction, late_rows: DataFrame
) -> DataFrame:
    """Roll affected systems back to before their late rows and return the rows to replay."""
    restore_point = change
    all_rows = late_rows.withColumn("turn", F.lit(change.number))
    for merge in reversed(change.merges):
        restore_point = store.version(merge["commit"] - 1)
        was_due = _cutoff_condition(
            merge["until"] and datetime.fromisoformat(merge["until"])
        )
        merge_input = restore_point.read(STAGING).filter(was_due)
        all_rows = all_rows.unionByName(
            merge_input.withColumn("turn", F.lit(restore_point.number))
        )
        if split_at_watermarks(restore_point, late_rows)[0].isEmpty():
            break
    else:
        _log.warning(
            "rows from before the state was last changed otherwise go to %s",
            LATE_ROWS.name,
        )

    # Deduplicate by key, keeping the row that arrived first.
    candidates = split_at_watermarks(
        restore_point, _filter_by_systems(all_rows, _get_distinct_systems(late_rows))
    )[1]
    arrival_rank = F.row_number().over(Window.partitionBy(*STAGING.key).orderBy("turn"))
    history = checkpoint_reliably(
        candidates.withColumn("place", arrival_rank).filter("place = 1")
    )
    new_rows = history.filter(F.col("turn") == change.number)
    change.append(LATE_ROWS, late_rows.join(new_rows, [*STAGING.key], "left_anti"))
    systems = _get_distinct_systems(new_rows)
    if not systems.isEmpty():
        _restore_system_state(change, restore_point, systems)
    return _filter_by_systems(history, systems).select(*STAGING.columns)


def _restore_system_state(
    change: Transaction, restore_point: Version, systems: DataFrame
) -> None:
    """Restore bikes and trips for the given systems, rewriting only the partitions that differ."""

    def restore_rows(current: DataFrame, previous: DataFrame) -> DataFrame:
        return _filter_by_systems(current, systems, "left_anti").unionByName(
            _filter_by_systems(previous, systems)
        )

    change.replace(BIKES, restore_rows(change.read(BIKES), restore_point.read(BIKES)))
    partitions = sorted({*change.parts(TRIPS), *restore_point.parts(TRIPS)})
    partitions = [
        p
        for p in partitions
        if change.folders(TRIPS, p) != restore_point.folders(TRIPS, p)
    ]

    def read_with_partition_name(version: Version) -> DataFrame:
        dfs = (
            version.read(TRIPS, p).withColumn("kept_in", F.lit(p)) for p in partitions
        )
        return reduce(DataFrame.union, dfs)

    if partitions:
        trips = restore_rows(
            read_with_partition_name(change), read_with_partition_name(restore_point)
        )
        change.clear(TRIPS, *partitions)
        change.extend_parts(TRIPS, trips, F.col("kept_in"))


def _get_distinct_systems(df: DataFrame) -> DataFrame:
    return checkpoint_reliably(df.select("system_id").distinct())


def _filter_by_systems(
    df: DataFrame, systems: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return join_lookup(df, systems, ["system_id"], ["bike_id"], how)
