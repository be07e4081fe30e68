"""Accept only snapshots newer than the watermark. Feeds send duplicates; caches serve stale data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import HOUR, period_index, interval_to_seconds
from spokewise.functions.columns import first_matching_label
from spokewise.functions.conversion import parse_timestamp
from spokewise.operators.skew import running_max_before

# A feed is polled three times per time-to-live.
POLLS_PER_TTL = 3

DELIVERY_KEY = ("system_id", "received_at", "load_id", "system_update_time")

_MIN_HOUR_SENTINEL = -(2**62)


def classify_polls(
    validated_polls: DataFrame,
    watermarks: DataFrame | None = None,
    feed_column: str = "feed_id",
) -> DataFrame:
    """Add each validated poll's `decision`: 'accepted', 'repeat', 'older' or 'invalid'.

    `watermarks` holds the latest accepted `system_update_time` per `feed_column` from earlier runs.
    """
    decisions = {
        "invalid": F.isnull("system_update_time"),
        **_build_staleness_checks("repeat", "older"),
    }
    return _with_previous_watermark(
        validated_polls, watermarks, feed_column, "fetched_at", "poll_id"
    ).select(
        "*",
        first_matching_label(decisions, otherwise="accepted").alias("decision"),
        (F.col("ttl") / POLLS_PER_TTL).alias("poll_interval_seconds"),
    )


def parse_delivered_rows(load_rows: DataFrame) -> DataFrame:
    """Parse the snapshot time, and drop load rows without a system id or a valid snapshot time."""
    parsed = load_rows.withColumn(
        "system_update_time", parse_timestamp("system_update_time")
    )
    return parsed.filter("system_id IS NOT NULL AND system_update_time IS NOT NULL")


def classify_deliveries(
    delivered_rows: DataFrame, watermarks: DataFrame | None = None
) -> DataFrame:
    """Classify each snapshot delivery as 'new', 'repeat' or 'late'."""
    deliveries = delivered_rows.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("row_count")
    )
    return _with_previous_watermark(deliveries, watermarks, *DELIVERY_KEY).select(
        *DELIVERY_KEY,
        first_matching_label(
            _build_staleness_checks("repeat", "late"), otherwise="new"
        ).alias("decision"),
        "row_count",
        interval_to_seconds(F.col("received_at") - F.col("system_update_time")).alias(
            "lag_seconds"
        ),
    )


def advance_watermarks(
    watermarks: DataFrame, arrivals: DataFrame, source_column: str
) -> DataFrame:
    """Return each source's maximum `system_update_time` across `watermarks` and `arrivals`."""
    return (
        watermarks.unionByName(arrivals.select(*watermarks.columns))
        .filter("system_update_time IS NOT NULL")
        .groupBy(source_column)
        .agg(F.max("system_update_time").alias("system_update_time"))
    )


def _build_staleness_checks(
    duplicate_label: str, stale_label: str
) -> dict[str, Column]:
    update_time = F.col("system_update_time")
    watermark = F.col("mark_before")
    return {
        duplicate_label: update_time == watermark,
        stale_label: update_time < watermark,
    }


def _with_previous_watermark(
    arrivals: DataFrame,
    watermarks: DataFrame | None,
    source_column: str,
    arrival_column: str,
    *tie_breakers: str
) -> DataFrame:
    """Add `mark_before`, the maximum `system_update_time` a source had sent before each arrival.

    Stored `watermarks` are unioned in as rows with a null arrival time, so they sort first.
    """
    if watermarks is not None:
        arrivals = arrivals.unionByName(watermarks, allowMissingColumns=True)
    return running_max_before(
        arrivals,
        keys=[source_column],
        block=F.coalesce(period_index(arrival_column, HOUR), F.lit(_MIN_HOUR_SENTINEL)),
        order=[arrival_column, *tie_breakers],
        mark_before=F.col("system_update_time"),
    ).filter(F.isnotnull(arrival_column))
