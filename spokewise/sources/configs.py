"""Watcher configurations stored as JSON files, one per feed schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FILE_SCHEMA = (
    "name_mapping map<string, string>, timestamp_conversion array<string>,"
    " table string, sql_function string, list_path string"
)


def read_config_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a `<config_name>.json` file, or a directory of them, as rows of `watcher_configs`.

    Each file contains an object with `name_mapping`, `timestamp_conversion`, `table` and optionally
    `sql_function` and `list_path`. Any other fields, such as the feed URL used by a fetcher, are
    ignored.
    """
    file_name = F.url_decode("_metadata.file_name")

    def require_field(field_name: str) -> Column:
        error_message = F.concat(file_name, F.lit(f" has no '{field_name}'"))
        return F.coalesce(field_name, F.raise_error(error_message))

    name_mapping = F.transform(
        F.map_entries(require_field("name_mapping")),
        lambda entry: F.struct(
            entry.key.alias("source_field"), entry.value.alias("target_column")
        ),
    )
    return spark.read.json(
        path, schema=_FILE_SCHEMA, multiLine=True, mode="FAILFAST"
    ).select(
        F.regexp_replace(file_name, r"\.json$", "").alias("config_name"),
        name_mapping.alias("name_mapping"),
        require_field("timestamp_conversion").alias("timestamp_conversion"),
        require_field("table").alias("target_table"),
        "sql_function",
        "list_path",
    )
