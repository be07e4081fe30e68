"""Landing zone for fetched feed documents. Fetching is left to any scheduler or HTTP client.

Two layouts are supported:

* Poll records: JSON Lines with the columns of `feed_polls`, including the raw response.
* Plain documents: one response per file, at `<config_name>/<feed name>/<any file name>`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import from_posix
from spokewise.model import FEED_POLLS

# Spark's default format truncates to milliseconds, which could reorder polls.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def land_polls(polls_df: DataFrame, folder: str) -> None:
    """Append poll records to a landing directory."""
    writer = polls_df.select(*FEED_POLLS.columns).write.option(
        "timestampNTZFormat", _TIME_FORMAT
    )
    writer.json(folder, mode="append", compression="snappy")


def read_poll_records(
    spark: SparkSession, folder: str, *, streaming: bool = False
) -> DataFrame:
    """Read landed poll records. A malformed record fails the read; a malformed payload does not."""
    reader = spark.readStream if streaming else spark.read
    return reader.json(
        folder, schema=FEED_POLLS.ddl, mode="FAILFAST", recursiveFileLookup=True
    )


def read_plain_documents(
    spark: SparkSession, folder: str, *, streaming: bool = False
) -> DataFrame:
    """Read plain documents as polls, deriving IDs from paths and fetch times from file mtimes."""
    reader = spark.readStream if streaming else spark.read
    path = F.col("_metadata.file_path")
    config_name, feed_name = (
        F.element_at(F.split(path, "/"), index) for index in (-3, -2)
    )
    modified_micros = F.unix_micros("_metadata.file_modification_time")
    return reader.text(folder, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64(path).alias("poll_id"),
        F.xxhash64(feed_name).alias("feed_id"),
        F.url_decode(config_name).alias("config_name"),
        from_posix(modified_micros / 1e6).alias("fetched_at"),
        F.col("value").alias("payload"),
    )
