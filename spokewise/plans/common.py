"""Shared defaults and helpers for the built-in jobs."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from spokewise.functions.clock import DAY, WEEK
from spokewise.model import Table
from spokewise.sources.scratch import new_scratch_path
from spokewise.sources.store import Store
from spokewise.workflows.state import start_from

# Default reporting times, fixed for reproducibility: the last merge of the stored bikes and
# trips, and the end of the following day of snapshots.
STATE_TIME = datetime(2025, 6, 2)
NEXT_MIDNIGHT = STATE_TIME + DAY
WEEK_BEFORE = STATE_TIME - WEEK


def open_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: Table
) -> Store:
    """Open the job's store, seeding a new one with writable copies of `tables` from `data_dir`."""
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    start_from(store, data_dir, *tables)
    return store


def new_export_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path `<output_dir>/<name>/<run timestamp>`, so runs don't overwrite each other."""
    root = output_dir or new_scratch_path(spark, "exports")
    return f"{root}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
