"""Incrementally maintain the snapshot archive, plan history, bike sketches and public ids.

Each dataset tracks the snapshots it has ingested, so reruns are idempotent and several incremental
runs produce the same result as a single run over all of their snapshots.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.model import ARCHIVE_STRETCHES, BIKE_KEY, SNAPSHOT_KEY, STAGING, Table
from spokewise.operators import archive, history, rotation, sketches
from spokewise.operators.integrity import IntegrityError, enforce_constraints
from spokewise.operators.skew import join_lookup
from spokewise.sources.days import (
    day_partition_name,
    list_day_partitions,
    pop_day_partitions,
    upsert_by_day,
)
from spokewise.sources.scratch import checkpoint_reliably
from spokewise.sources.store import Transaction
from spokewise.sources.tables import empty_table, infer_table

ARCHIVE = Table("snapshot_archive", ARCHIVE_STRETCHES.types)
RESTORED_ROWS = Table("restored_rows", STAGING.types, STAGING.key, STAGING.optional)
PUBLIC_IDS = Table(
    "public_ids",
    {
        **{column: STAGING.types[column] for column in STAGING.key},
        "id_since": "timestamp_ntz",
        "public_id": "string",
    },
)
_PLAN_INTERVALS = Table(
    "plan_stretches",
    {
        column: ARCHIVE.types[column]
        for column in (*BIKE_KEY, *archive.SPAN_COLUMNS, "pricing_plan_id")
    },
)


class _SnapshotBatch(NamedTuple):
    """The `rows` and `times` of new snapshots, plus the previously ingested times in `known`.

    `seams` holds the reprocessing boundary (`seam`) of each system with new snapshots: the last
    known snapshot before them, falling back to the first new one. It is None when no stored data
    can be affected.
    """

    rows: DataFrame
    times: DataFrame
    known: DataFrame
    seams: DataFrame | None

    def days_from_seams(self, change: Transaction, table: Table) -> list[str]:
        """List the table's day partitions from the earliest reprocessing boundary onward."""
        return list_day_partitions(
            change, table, self.seams.agg(F.min("seam")).first()[0]
        )


def archive_snapshots(change: Transaction, snapshots: DataFrame) -> DataFrame:
    """Add snapshots to the archive and return all archived intervals."""
    return _extend_intervals(
        change, ARCHIVE, _ingest_snapshots(change, "snapshot_times", snapshots)
    )


def update_plan_history(change: Transaction, snapshots: DataFrame) -> DataFrame:
    """Add snapshots to the pricing plan history and return all of its periods."""
    batch = _ingest_snapshots(
        change, "plan_snapshot_times", snapshots.select(*STAGING.key, "pricing_plan_id")
    )
    intervals = _extend_intervals(change, _PLAN_INTERVALS, batch)
    interval_starts = intervals.withColumnRenamed("first_seen", "system_update_time")
    periods = history.plan_periods(interval_starts, weight="snapshot_count")
    return change.replace(infer_table("pricing_plan_history", periods), periods)


def update_bike_sketches(change: Transaction, snapshots: DataFrame) -> DataFrame:
    """Merge snapshots into the hourly bike sketches and return all sketches."""
    batch = _ingest_snapshots(change, "sketch_snapshot_times", snapshots)
    hourly = sketches.build_bike_sketches(batch.rows)
    table = infer_table("bike_sketches", hourly)
    if batch.seams is not None:
        existing = pop_day_partitions(change, table, batch.times, "system_update_time")
        hourly = sketches.merged(
            hourly.unionByName(existing), "system_id", "hour_start"
        )
    change.extend_parts(table, hourly, day_partition_name("hour_start"))
    return change.read(table)


def register_public_ids(change: Transaction, snapshots: DataFrame) -> DataFrame:
    """Assign public ids to the rows of new snapshots and return the full id mapping."""
    batch = _ingest_snapshots(change, "published_snapshot_times", snapshots)
    published_ids = empty_table(change.spark, PUBLIC_IDS)
    if batch.seams is not None:
        published_ids = change.read_parts(
            PUBLIC_IDS, batch.days_from_seams(change, PUBLIC_IDS)
        )
    assigned_ids = rotation.assign_public_ids(batch.rows, published_ids)
    change.extend_parts(
        PUBLIC_IDS, assigned_ids, day_partition_name("system_update_time")
    )
    return change.read(PUBLIC_IDS)


def restore_archive(
    change: Transaction, intervals: DataFrame, snapshot_times: DataFrame
) -> DataFrame:
    """Expand archived intervals into rows, upsert them and return all restored rows.

    Invalid intervals are reported in `archive_faults`.
    """
    coverage = archive.compute_coverage(intervals, snapshot_times)
    restored_rows = archive.fill_missing_report_times(
        archive.expand_intervals(coverage)
    )
    written = upsert_by_day(change, RESTORED_ROWS, restored_rows, "system_update_time")
    enforce_constraints(written, RESTORED_ROWS, deal_by=BIKE_KEY)
    invalid_intervals = archive.find_invalid_intervals(coverage)
    change.replace(infer_table("archive_faults", invalid_intervals), invalid_intervals)
    return change.read(RESTORED_ROWS)


def _ingest_snapshots(
    change: Transaction, times_table_name: str, snapshots: DataFrame
) -> _SnapshotBatch:
    table = infer_table(times_table_name, archive.snapshot_times(snapshots))
    known_times = change.read(table)
    is_initial_load = not change.folders(table)
    if not is_initial_load:
        snapshots = join_lookup(
            snapshots, known_times, SNAPSHOT_KEY, ["bike_id"], "left_anti"
        )
    new_times = change.append(table, archive.snapshot_times(snapshots))
    if is_initial_load or new_times.isEmpty():
        return _SnapshotBatch(snapshots, new_times, known_times, None)
    first_new_times = checkpoint_reliably(
        new_times.groupBy("system_id").agg(F.min("system_update_time").alias("first"))
    )
    previous_times = (
        join_lookup(known_times, first_new_times, ["system_id"], ["system_update_time"])
        .filter("system_update_time < first")
        .groupBy("system_id")
        .agg(F.max("system_update_time").alias("before"))
    )
    boundaries = first_new_times.join(previous_times, "system_id", "left")
    boundaries = boundaries.select(
        "system_id", F.coalesce("before", "first").alias("seam")
    )
    return _SnapshotBatch(
        snapshots, new_times, known_times, checkpoint_reliably(boundaries)
    )


def _extend_intervals(
    change: Transaction, table: Table, batch: _SnapshotBatch
) -> DataFrame:
    """Merge a batch into an interval table, aborting the commit if row counts do not reconcile."""
    expected_count = _sum_column(batch.times, "row_count")
    if batch.seams is None:
        intervals = archive.unchanged_stretches(batch.rows)
    else:
        recent_intervals = change.take(table, batch.days_from_seams(change, table))
        intervals = archive.merge_new_snapshots(
            recent_intervals, batch.known, batch.seams, batch.rows
        )
        expected_count += _sum_column(recent_intervals, "snapshot_count")
    actual_count = _sum_column(
        change.extend_parts(table, intervals, day_partition_name("last_seen")),
        "snapshot_count",
    )
    if actual_count != expected_count:
        raise IntegrityError(
            f"{table.name} covers {actual_count} rows, but should cover {expected_count}"
        )
    return change.read(table)


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0
