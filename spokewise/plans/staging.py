"""Jobs that load, merge and purge the staging table, and backfill state from snapshots."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spokewise.model import BIKES, LOAD_ROWS, STAGING, TRIPS
from spokewise.operators import loads
from spokewise.operators.fleet import drop_partial_snapshots
from spokewise.plans.common import STATE_TIME, open_store
from spokewise.sources.tables import read_table
from spokewise.workflows import state
from spokewise.workflows.loads import STAGING_BY_LOAD, bulk_load
from spokewise.workflows.staging import merge_staging, purge_staging, get_system_status


def staging_bulk_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load pending raw rows into staging, atomically per load, and return the accepted rows."""
    store = open_store(spark, data_dir, output_dir, STAGING)
    bulk_load(store, read_table(spark, data_dir, LOAD_ROWS))
    return store.current().read(STAGING_BY_LOAD).filter("load_id IS NOT NULL")


def merge_snapshots_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all staged snapshots into the bikes and trips tables, and return the trips."""
    store = open_store(spark, data_dir, output_dir, STAGING, BIKES, TRIPS)
    merge_staging(store)
    return state.read_trips(store.current())


def merge_snapshots_bikes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all staged snapshots into the bikes table only, and return the bikes."""
    store = open_store(spark, data_dir, output_dir, STAGING, BIKES)
    merge_staging(store, with_trips=False)
    return store.current().read(BIKES)


def merge_with_holdback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: datetime = STATE_TIME + timedelta(hours=21),
) -> DataFrame:
    """Merge staged snapshots up to `until`, defer later ones, and return each system's status."""
    store = open_store(spark, data_dir, output_dir, STAGING, BIKES, TRIPS)
    merge_staging(store, until)
    return get_system_status(store.current())


def recover_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover from downtime: load pending rows, merge all staged snapshots and return the bikes."""
    store = open_store(spark, data_dir, output_dir, STAGING, BIKES, TRIPS)
    bulk_load(store, read_table(spark, data_dir, LOAD_ROWS))
    merge_staging(store)
    return store.current().read(BIKES)


def backfill_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the trips table from snapshots only, overwriting any previous version."""
    with open_store(spark, data_dir, output_dir).change() as txn:
        state.rebuild_trips(txn, read_table(spark, data_dir, STAGING))
    return state.read_trips(txn)


def backfill_trips_without_dropouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild trips, skipping snapshots that omit most of their fleet to avoid spurious trips."""
    complete_snapshots = drop_partial_snapshots(read_table(spark, data_dir, STAGING))
    with open_store(spark, data_dir, output_dir).change() as txn:
        state.rebuild_trips(txn, complete_snapshots)
    return state.read_trips(txn)


def backfill_bikes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the bikes table from snapshots only, overwriting any previous version."""
    with open_store(spark, data_dir, output_dir).change() as txn:
        state.rebuild_bikes(txn, read_table(spark, data_dir, STAGING))
    return txn.read(BIKES)


def staging_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = STATE_TIME + timedelta(hours=12),
) -> DataFrame:
    """Delete staged snapshots up to the cutoff, and report the remaining backlog per system."""
    return purge_staging(open_store(spark, data_dir, output_dir, STAGING), cutoff)


def load_column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the staging table's type and not-null constraints per load and column."""
    return loads.count_column_violations(read_table(spark, data_dir, LOAD_ROWS))


def load_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in pending loads that would violate the staging table's uniqueness constraint."""
    pending = read_table(spark, data_dir, LOAD_ROWS)
    staged = read_table(spark, data_dir, STAGING)
    return loads.find_duplicate_keys(pending, staged)
