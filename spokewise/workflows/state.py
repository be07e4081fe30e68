"""Keep the stored bikes and trips in sync with the snapshots.

The trips table is unbounded, but a merge can only update a bike's latest trip or replace one with
the same start time. The table is therefore partitioned so that merge cost scales with fleet size
and history is never rewritten:

* `latest`: each bike's latest trip. Rewritten by every merge.
* day partitions: historical trips that have a later trip, partitioned by start date so that a
  trailing window reads only the days it covers. Append-only.
* `backdated`: the few trips that started before their bike's latest trip because its clock ran
  backwards. They override any historical trip with the same key.

The first merge splits a store's initial trips table into these partitions.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.columns import first_matching_label, is_true
from spokewise.functions.windows import bike_window
from spokewise.model import BIKE_KEY, BIKES, SNAPSHOT_KEY, STAGING, TRIPS, Table
from spokewise.operators.gate import advance_watermarks
from spokewise.operators.integrity import enforce_constraints
from spokewise.operators.merge import merge_bikes, merge_trips, turning_points
from spokewise.operators.skew import join_lookup
from spokewise.operators.timeline import PUBLICATION_ORDER
from spokewise.session import run_concurrently
from spokewise.sources.days import day_partition_name, list_day_partitions
from spokewise.sources.scratch import checkpoint_reliably
from spokewise.sources.store import ADOPTED, Transaction, Store, Version
from spokewise.sources.tables import (
    empty_table,
    has_table,
    read_table,
    infer_table,
    table_path,
)

SYSTEM_WATERMARKS = Table(
    "system_marks", {column: STAGING.types[column] for column in SNAPSHOT_KEY}
)
LATE_ROWS = Table("late_rows", STAGING.types)

_LATEST, _BACKDATED = "latest", "backdated"
_MUTABLE_PARTITIONS = (ADOPTED, _LATEST, _BACKDATED)


def start_from(store: Store, data_dir: str, *tables: Table) -> None:
    """Bootstrap a store with writable copies of tables from a data directory.

    Bikes and trips are imported only if the store has none. Staged rows are imported once per data
    directory, so each daily run can supply a new one. If the store built its bikes or trips from
    scratch, a directory that contains any is rejected, since they would be silently ignored.
    """
    version = store.current()

    def is_loaded(table: Table) -> bool:
        if table is STAGING:
            return version.has_adopted(table_path(data_dir, table))
        return table.name in version.tables

    for table in tables:
        built_from_scratch = is_loaded(table) and not version.started_from_files(table)
        if built_from_scratch and _has_rows(store, data_dir, table):
            raise ValueError(
                f"{store.root} began without the {table.name} that {data_dir} holds"
            )
    missing_tables = [table for table in tables if not is_loaded(table)]
    if TRIPS in missing_tables and is_loaded(BIKES):
        raise ValueError(
            f"{store.root} has kept bikes without trips, so the two would not match"
        )
    if missing_tables:
        with store.change() as change:
            for table in missing_tables:
                change.adopt(table, table_path(data_dir, table))


def _has_rows(store: Store, data_dir: str, table: Table) -> bool:
    exists = has_table(store.spark, data_dir, table)
    return exists and not read_table(store.spark, data_dir, table).isEmpty()


def read_trips(version: Version, since: datetime | None = None) -> DataFrame:
    """Read trips, pruning day partitions before `since` if given. Some older trips may remain."""
    pruned_days = set(list_day_partitions(version, TRIPS)) - set(
        list_day_partitions(version, TRIPS, since)
    )
    excluded = {*_MUTABLE_PARTITIONS, *pruned_days}
    historical = version.read_parts(
        TRIPS, [p for p in version.parts(TRIPS) if p not in excluded]
    )
    if version.folders(TRIPS, _BACKDATED):
        historical = historical.join(
            version.read(TRIPS, _BACKDATED), [*TRIPS.key], "left_anti"
        )
    return version.read(TRIPS, *_MUTABLE_PARTITIONS).unionByName(historical)


def apply_snapshots(
    change: Transaction,
    rows: DataFrame,
    order: Sequence[str] = PUBLICATION_ORDER,
    *,
    with_trips: bool = True,
    timeline: DataFrame | None = None,
) -> None:
    """Merge snapshots into bikes and trips; see `turning_points`.

    `with_trips=False` is ignored if the store already has trips, since they would go out of sync.
    """
    find_change_points = partial(
        turning_points, rows, change.read(BIKES), order, timeline
    )
    if not with_trips and not change.folders(TRIPS):
        write_bikes(change, find_change_points())
        return
    change_points, _ = run_concurrently(
        change.spark,
        lambda: checkpoint_reliably(find_change_points()),
        lambda: partition_initial_trips(change),
    )
    run_concurrently(
        change.spark,
        lambda: write_bikes(change, change_points),
        lambda: _write_trips(change, change_points),
    )


def write_bikes(change: Transaction, change_points: DataFrame) -> None:
    """Overwrite the bikes table with its state after `change_points` and enforce constraints."""
    enforce_constraints(change.replace(BIKES, merge_bikes(change_points)), BIKES)


def apply_if_newer(
    change: Transaction,
    rows: DataFrame,
    apply: Callable[[Transaction, DataFrame], None],
) -> None:
    """Call `apply` with the snapshots that are newer than their system's watermark.

    An older snapshot would revert the state and create spurious trips, so its rows are written to
    `late_rows` instead.
    """
    watermarks = change.read(SYSTEM_WATERMARKS)
    writes = [
        partial(
            change.replace,
            SYSTEM_WATERMARKS,
            advance_watermarks(watermarks, rows, "system_id"),
        )
    ]
    if change.folders(SYSTEM_WATERMARKS):
        late_rows, rows = split_at_watermarks(change, rows)
        writes.append(
            partial(change.append, infer_table(LATE_ROWS.name, late_rows), late_rows)
        )
    run_concurrently(change.spark, partial(apply, change, rows), *writes)


def split_at_watermarks(
    version: Version, rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those at or before their system's watermark in `version` and the rest."""
    watermarks = version.read(SYSTEM_WATERMARKS).withColumnRenamed(
        "system_update_time", "mark"
    )
    joined = join_lookup(
        rows, watermarks, ["system_id"], spread_by=["bike_id"], how="left"
    )
    is_late = is_true(F.col("system_update_time") <= F.col("mark"))
    return joined.filter(is_late).drop("mark"), joined.filter(~is_late).drop("mark")


def rebuild_bikes(change: Transaction, history: DataFrame) -> None:
    """Rebuild the bikes table from snapshot history, ignoring the stored state."""
    write_bikes(change, turning_points(history, empty_table(change.spark, BIKES)))


def rebuild_trips(change: Transaction, history: DataFrame) -> None:
    """Rebuild the trips table from snapshot history, ignoring the stored state."""
    change.clear(TRIPS)
    _write_trips(change, turning_points(history, empty_table(change.spark, BIKES)))


def _write_trips(change: Transaction, change_points: DataFrame) -> None:
    latest_trips = change.read(TRIPS, _LATEST).withColumn(
        "latest_start", F.col("start_time")
    )
    mutable_trips = latest_trips.unionByName(
        change.read(TRIPS, _BACKDATED), allowMissingColumns=True
    )
    partition_conditions = {
        _LATEST: F.col("start_time") == F.max("start_time").over(bike_window()),
        _BACKDATED: F.col("start_time") < F.max("latest_start").over(bike_window()),
    }
    partition = first_matching_label(
        partition_conditions, otherwise=day_partition_name("start_time")
    )
    change.clear(TRIPS, _LATEST, _BACKDATED)
    enforce_constraints(
        change.extend_parts(
            TRIPS, merge_trips(change_points, mutable_trips), partition
        ),
        TRIPS,
    )


def partition_initial_trips(change: Transaction) -> None:
    """Partition the trips imported at bootstrap. No-op if they are already partitioned."""
    if not change.folders(TRIPS, ADOPTED):
        return
    trips = change.read(TRIPS, ADOPTED)
    change.clear(TRIPS, ADOPTED)
    latest_starts = checkpoint_reliably(
        trips.groupBy(*BIKE_KEY).agg(F.max("start_time").alias("latest_start"))
    )
    trips = join_lookup(trips, latest_starts, BIKE_KEY, spread_by=["start_time"])
    is_latest = F.col("start_time") == F.col("latest_start")
    partition = F.when(is_latest, _LATEST).otherwise(day_partition_name("start_time"))
    enforce_constraints(change.extend_parts(TRIPS, trips, partition), TRIPS)
