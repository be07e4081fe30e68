"""Sessionize search page refreshes from requests that may arrive out of order.

Spark's session windows either drop late rows or re-emit every session in every batch. Here a batch
updates only the sessions adjacent to its requests: it retracts them with a `sign` of -1, and
inserts the extended or merged sessions with +1. Compaction drops the rows that cancel out.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import SECOND, period_index
from spokewise.functions.columns import ColumnOrName, is_true
from spokewise.functions.terms import sum_subtotals
from spokewise.functions.windows import before, so_far
from spokewise.model import SEARCH_PARAMETERS, Table
from spokewise.sources.scratch import checkpoint_reliably
from spokewise.sources.store import Transaction, Version
from spokewise.streaming.runner import StreamTarget

_SESSION_CHANGES = Table(
    "search_sessions",
    {
        "first_request_id": "bigint",
        "search": f"struct<{', '.join(f'{name}: string' for name in SEARCH_PARAMETERS)}>",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "request_count": "bigint",
        "sign": "bigint",
    },
)
_SESSION_COLUMNS = _SESSION_CHANGES.columns[:-1]


def track_sessions(
    searches: DataFrame, target: StreamTarget, gap: timedelta = 30 * SECOND
) -> StreamingQuery:
    """Maintain sessions of identical searches whose consecutive requests are within `gap`."""

    def process_batch(txn: Transaction, requests_df: DataFrame) -> None:
        incoming_df = checkpoint_reliably(_preaggregate_requests(requests_df, gap))
        lower_bound = incoming_df.select(F.min("session_start") - F.lit(gap)).scalar()
        upper_bound = incoming_df.select(F.max("session_end") + F.lit(gap)).scalar()
        overlaps_batch = (F.col("session_end") >= lower_bound) & (
            F.col("session_start") <= upper_bound
        )
        stored_df = txn.read(_SESSION_CHANGES).filter(overlaps_batch)
        affected_df = (
            _compute_net_changes(stored_df)
            .join(incoming_df.select("search").distinct(), "search")
            .drop("sign")
        )
        inserts_df = _merge_sessions(
            affected_df.unionByName(incoming_df), gap
        ).withColumn("sign", F.lit(1))
        retractions_df = affected_df.withColumn("sign", F.lit(-1))
        txn.append(
            _SESSION_CHANGES,
            _compute_net_changes(inserts_df.unionByName(retractions_df)),
        )
        if target.is_compaction_due(txn):
            txn.replace(
                _SESSION_CHANGES, _compute_net_changes(txn.read(_SESSION_CHANGES))
            )

    return target.start(searches.dropDuplicates(["request_id"]), process_batch)


def read_sessions(version: Version) -> DataFrame:
    """Return the current sessions after applying retractions."""
    return _compute_net_changes(version.read(_SESSION_CHANGES)).select(
        "first_request_id", "search.*", "session_start", "session_end", "request_count"
    )


def _compute_net_changes(changes_df: DataFrame) -> DataFrame:
    return (
        changes_df.groupBy(*_SESSION_COLUMNS)
        .agg(*sum_subtotals("sign"))
        .filter("sign != 0")
    )


def _preaggregate_requests(requests_df: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate identical searches into `gap`-sized time buckets, so hot keys have few rows."""
    single_sessions_df = requests_df.select(
        F.col("request_id").alias("first_request_id"),
        F.struct(*SEARCH_PARAMETERS).alias("search"),
        F.col("requested_at").alias("session_start"),
        F.col("requested_at").alias("session_end"),
        F.lit(1).alias("request_count"),
    )
    return _aggregate_sessions(single_sessions_df, period_index("session_start", gap))


def _merge_sessions(sessions_df: DataFrame, gap: timedelta) -> DataFrame:
    search_window = Window.partitionBy("search").orderBy(
        "session_start", "first_request_id"
    )
    merge_cutoff = F.max("session_end").over(before(search_window)) + F.lit(gap)
    new_session_start = F.when(
        ~is_true(F.col("session_start") <= merge_cutoff), F.col("session_start")
    )
    merged_start = F.max("opens_at").over(so_far(search_window))
    labelled_df = sessions_df.withColumn("opens_at", new_session_start).withColumn(
        "opened_at", merged_start
    )
    return _aggregate_sessions(labelled_df, "opened_at")


def _aggregate_sessions(sessions_df: DataFrame, group_key: ColumnOrName) -> DataFrame:
    return (
        sessions_df.groupBy("search", group_key)
        .agg(
            F.min("first_request_id").alias("first_request_id"),
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_subtotals("request_count"),
        )
        .select(*_SESSION_COLUMNS)
    )
