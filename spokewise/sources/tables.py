"""Input tables in a data directory, with one `<table>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.model import Table
from spokewise.sources.files import Files


def table_path(data_dir: str, table: Table) -> str:
    """Return a table's path in a data directory."""
    return f"{data_dir}/{table.name}.parquet"


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    """Return whether the table exists in a data directory."""
    return Files(spark, data_dir).exists(table_path(data_dir, table))


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive.

    Each micro-batch reads all new files, so rows that were written together arrive together.
    """
    # The streaming file source rejects a single-file path but accepts a glob matching that file.
    return spark.readStream.schema(table.ddl).parquet(
        f"{data_dir}/{{{table.name}.parquet}}"
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions; larger scans are not shuffled.

    Feed documents compress about 50x, so even a small file can be expensive to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() * 2 > parallelism
        else df.repartition(parallelism)
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty table in a form that the optimizer prunes from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS {column}"
        for column, data_type in table.types.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def infer_table(name: str, df: DataFrame) -> Table:
    """Build a table definition from a DataFrame's schema."""
    return Table(name, dict(df.dtypes))
