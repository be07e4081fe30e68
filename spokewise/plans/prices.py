"""Jobs that process polled pricing plans."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.model import PLAN_POLLS, TRIP_FARES, TRIPS
from spokewise.plans.common import open_store
from spokewise.sources.tables import read_table, ensure_min_partitions
from spokewise.workflows.prices import update_fares_and_revenue, ingest_price_polls


def trip_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each closed trip's fare from the prices in effect at its start, and store revenue."""
    with open_store(spark, data_dir, output_dir).change() as txn:
        ingest_price_polls(
            txn, ensure_min_partitions(read_table(spark, data_dir, PLAN_POLLS))
        )
        update_fares_and_revenue(txn, read_table(spark, data_dir, TRIPS))
    return txn.read(TRIP_FARES)
