"""Intermediate results in a shared scratch directory, where they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spokewise.sources.files import Files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not scratch_root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_root = tempfile.mkdtemp(prefix="spokewise-")
    if not checkpoint_dir:
        context.setCheckpointDir(scratch_root)
    return scratch_root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a directory under the scratch root that is deleted when the application exits."""
    path = new_scratch_path(spark, prefix)
    Files(spark, path).create_until_exit(path)
    return path


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is deleted when the application exits.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark size statistics. Upstream
    shuffle files are cleaned up as soon as the write finishes.
    """
    spark = df.sparkSession
    path = f"{create_temp_folder(spark, 'table')}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
