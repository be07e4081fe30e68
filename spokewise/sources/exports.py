"""JSON Lines exports for the web pages. Sorting the files by name preserves record order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.formats import format_http_date
from spokewise.model import BIKE_KEY


def free_bike_fields() -> list[Column | str]:
    """Return the record fields that the search page reads, in output order."""
    return [
        "bike_id",
        "current_range_meters",
        "distance",
        format_http_date("free_state_start").alias("free_state_start"),
        "lat",
        "lon",
        "vehicle_type_id",
    ]


def serialize_free_bikes(bikes_df: DataFrame) -> DataFrame:
    """Return each bike with its record serialized as a JSON string."""
    return bikes_df.select(
        *BIKE_KEY,
        format_http_date("free_state_start").alias("free_state_text"),
        F.to_json(F.struct(*free_bike_fields())).alias("json_text"),
    )


def write_records(
    df: DataFrame, output_dir: str, compression: str | None = None
) -> None:
    """Write rows as JSON records, including null fields. `output_dir` must not already exist."""
    df.write.json(output_dir, ignoreNullFields=False, compression=compression)


def write_free_bikes(bikes_df: DataFrame, output_dir: str) -> None:
    """Write the result of a free-bike search in the search page's record format."""
    write_records(bikes_df.select(*free_bike_fields()), output_dir)


def write_search_results(results_df: DataFrame, output_dir: str) -> None:
    """Write the results for an entire search log, compressed because of their volume."""
    records_df = results_df.select(
        "request_id", "list_position", "system_id", *free_bike_fields()
    )
    write_records(records_df, output_dir, compression="snappy")


def write_statistics(report_df: DataFrame, output_dir: str) -> None:
    """Write a statistics report in one job, partitioned into `global` and `by_bikes` sections.

    The list of bikes is unbounded, so each section is a directory of records, not a JSON array.
    """
    section = F.when(F.col("report_scope") == "global", "global").otherwise("by_bikes")
    (
        report_df.withColumn("section", section)
        .drop("report_scope")
        .sortWithinPartitions("section", "list_position")
        .write.partitionBy("section")
        .json(output_dir, ignoreNullFields=False)
    )
