"""Jobs that process each bike's snapshot history."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.model import ARCHIVE_STRETCHES, ARCHIVE_TIMES, BIKES, STAGING
from spokewise.operators import history, rotation
from spokewise.operators.integrity import IntegrityError
from spokewise.operators.merge import build_bike_change_feed, turning_points
from spokewise.operators.skew import estimate_partition_count
from spokewise.plans.common import new_export_folder, open_store
from spokewise.sources.tables import read_table
from spokewise.workflows import archives


def snapshot_bike_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert snapshots into a change feed of new, missing and returned bikes."""
    snapshots = read_table(spark, data_dir, STAGING)
    bikes = read_table(spark, data_dir, BIKES)
    return build_bike_change_feed(turning_points(snapshots, bikes))


def bike_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's absences from the feed, with duration, distance and range consumed."""
    return history.absences(read_table(spark, data_dir, STAGING))


def free_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which each bike was free between absences."""
    return history.free_spells(read_table(spark, data_dir, STAGING))


def pricing_plan_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each bike's stored pricing plan history and return its validity periods."""
    with open_store(spark, data_dir, output_dir).change() as txn:
        return archives.update_plan_history(txn, read_table(spark, data_dir, STAGING))


def snapshot_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive snapshots as run-length encoded rows plus snapshot times; return the encoded rows."""
    with open_store(spark, data_dir, output_dir).change() as txn:
        return archives.archive_snapshots(txn, read_table(spark, data_dir, STAGING))


def snapshot_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and store staging rows from archived run-length encoded rows and snapshot times."""
    archive_dfs = (
        read_table(spark, data_dir, table)
        for table in (ARCHIVE_STRETCHES, ARCHIVE_TIMES)
    )
    with open_store(spark, data_dir, output_dir).change() as txn:
        return archives.restore_archive(txn, *archive_dfs)


def publish_rotated_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    publish_dir: str | None = None,
    link_prefix: str = "https://bikes.example/rent",
    ttl: int = 600,
) -> DataFrame:
    """Publish snapshots with bike ids rotated after each trip, and return the private id mapping.

    The mapping is committed first, so every published id is already persisted. Documents are
    written one per line to gzip files in a new directory under `publish_dir`, then read back for
    validation.
    """
    snapshots = read_table(spark, data_dir, STAGING)
    with open_store(spark, data_dir, output_dir).change() as txn:
        id_mapping = archives.register_public_ids(txn, snapshots)
    num_partitions = estimate_partition_count(id_mapping)
    rotated = rotation.with_public_ids(snapshots, id_mapping, num_partitions)
    path = new_export_folder(spark, publish_dir or output_dir, "public_feed")
    rotation.build_public_documents(rotated, link_prefix, ttl).write.text(
        path, compression="gzip"
    )
    unmatched = rotation.find_unmatched_rows(
        spark.read.text(path), rotated, num_partitions
    )
    if mismatch := unmatched.orderBy("last_updated").first():
        raise IntegrityError(
            f"the documents in {path} differ from the staged rows at {mismatch}"
        )
    return id_mapping


def bike_time_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each bike's observed time by status: available, reserved, disabled or away."""
    return history.time_budgets(read_table(spark, data_dir, STAGING))


def silent_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect moves that were not recorded as trips because the bike stayed in the feed."""
    return history.silent_moves(read_table(spark, data_dir, STAGING))


def battery_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect battery swaps and recharges from jumps in a bike's range."""
    return history.battery_swaps(read_table(spark, data_dir, STAGING))


def report_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bikes with faulty clocks, which make their trip timestamps unreliable."""
    return history.clock_faults(read_table(spark, data_dir, STAGING))
