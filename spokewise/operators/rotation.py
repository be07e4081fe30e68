"""Build public feed documents from snapshots, rotating each bike's id after every trip."""

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import HOUR, SECOND, period_index
from spokewise.functions.columns import clamp
from spokewise.functions.windows import bike_window, so_far
from spokewise.model import BIKE_KEY, LISTING_TYPES, STAGING
from spokewise.operators.skew import estimate_partition_count
from spokewise.operators.timeline import with_timeline_columns

_MAX_POSIX_SECONDS = 10**10 - 1
_PUBLISHED_IDS_SCHEMA = "last_updated bigint, data struct<bikes: array<struct<system_id: string, bike_id: string>>>"
# Colocate each system's snapshots by hour so that their repeated ids compress well.
_PARTITION_KEY = ("system_id", "hour")


def assign_public_ids(staged: DataFrame, published: DataFrame) -> DataFrame:
    """Return the key of each new staged row with its `public_id`, valid from `id_since`.

    A bike keeps its id while it appears in consecutive snapshots, including those already
    `published`. New ids are hashes salted with a random secret that is not stored.
    """
    window = bike_window("seq")
    is_session_start = ~F.lag("seq").over(window).eqNullSafe(F.col("seq") - 1)
    session_key = F.to_json(
        F.array(*BIKE_KEY, F.col("system_update_time").cast("string"))
    )
    new_id = F.substring(
        F.sha2(F.concat(F.lit(secrets.token_hex()), session_key), 256), 1, 32
    )
    id_assignment = F.when(
        F.isnotnull("public_id"), F.struct("id_since", "public_id")
    ).when(
        is_session_start,
        F.struct(
            F.col("system_update_time").alias("id_since"), new_id.alias("public_id")
        ),
    )
    keys = staged.select(*STAGING.key).unionByName(published, allowMissingColumns=True)
    return (
        with_timeline_columns(keys)
        .repartition(estimate_partition_count(keys), *BIKE_KEY)
        .withColumn("name", id_assignment)
        .withColumn("name", F.last("name", ignorenulls=True).over(so_far(window)))
        .filter("public_id IS NULL")
        .select(*STAGING.key, "name.*")
    )


def with_public_ids(
    staged: DataFrame, id_registry: DataFrame, num_partitions: int
) -> DataFrame:
    """Add `public_id` and `hour` to staged rows, failing if a row is missing from the registry.

    A join would spread each snapshot across partitions. A union and window keep it in one
    partition, so its document can be built and validated without shuffling the rows again.
    """
    ids = id_registry.select(*STAGING.key, "public_id").dropna()
    matched_id = F.max("public_id").over(Window.partitionBy(*STAGING.key, "hour"))
    missing_id_error = F.raise_error(
        "a snapshot has gained a bike since it was first published"
    )
    return (
        staged.unionByName(ids, allowMissingColumns=True)
        .withColumn("hour", _to_epoch_hour(_to_posix_seconds("system_update_time")))
        .repartition(num_partitions, *_PARTITION_KEY)
        .withColumn("own_id", matched_id)
        .filter("public_id IS NULL")
        .select(
            *staged.columns,
            "hour",
            F.coalesce("own_id", missing_id_error).alias("public_id"),
        )
    )


def build_public_documents(
    listings: DataFrame, link_prefix: str, ttl: int
) -> DataFrame:
    """Build one JSON document per snapshot from the output of `with_public_ids`.

    The public ids also determine the bikes' sort order and rental links.
    """
    fields = {
        name: F.col(name) for name in LISTING_TYPES if not name.startswith("rental_uri")
    }
    fields["last_reported"] = _to_posix_seconds("last_reported")
    links = (
        F.concat(F.lit(f"{link_prefix}/{platform}/"), "public_id").alias(platform)
        for platform in ("android", "ios")
    )
    bike = F.struct(
        "system_id",
        F.col("public_id").alias("bike_id"),
        *(value.alias(name) for name, value in fields.items()),
        F.struct(*links).alias("rental_uris"),
    )
    document = F.struct(
        _to_posix_seconds("system_update_time").alias("last_updated"),
        F.lit(ttl).alias("ttl"),
        F.struct(F.sort_array(F.collect_list(bike)).alias("bikes")).alias("data"),
    )
    by_snapshot = listings.groupBy(*_PARTITION_KEY, "system_update_time")
    return by_snapshot.agg(F.to_json(document).alias("value")).select("value")


def find_unmatched_rows(
    documents: DataFrame, listings: DataFrame, num_partitions: int
) -> DataFrame:
    """Return listings whose counts differ between the documents and the `with_public_ids` output.

    Only the document side is shuffled if `listings` was built with the same `num_partitions`.
    """
    actual = (
        documents.select(F.from_json("value", _PUBLISHED_IDS_SCHEMA).alias("document"))
        .select("document.last_updated", F.inline_outer("document.data.bikes"))
        .withColumn("hour", _to_epoch_hour(F.col("last_updated")))
        .repartition(num_partitions, *_PARTITION_KEY)
        .withColumn("excess", F.lit(1))
    )
    last_updated = _to_posix_seconds("system_update_time")
    expected = listings.select(
        last_updated, "system_id", "public_id", "hour", F.lit(-1)
    )
    by_listing = actual.union(expected).groupBy("last_updated", *BIKE_KEY, "hour")
    return (
        by_listing.agg(F.sum("excess").alias("excess"))
        .filter("excess != 0")
        .drop("hour")
    )


def _to_epoch_hour(posix_seconds: Column) -> Column:
    return F.floor(posix_seconds / HOUR.total_seconds())


def _to_posix_seconds(timestamp_column: str) -> Column:
    """Convert to whole POSIX seconds, clamped to the feed range: non-negative, at most ten digits."""
    return clamp(period_index(timestamp_column, SECOND), 0, _MAX_POSIX_SECONDS)
