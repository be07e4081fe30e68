"""Dispatch each kind of feed to its parser and log the row count and duration of every load."""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.model import FEED_POLLS, PLAN_POLLS, PRICING_PLANS, STAGING, Table
from spokewise.operators.integrity import IntegrityError
from spokewise.sources.store import Transaction
from spokewise.workflows.feeds import stage_listed_bikes
from spokewise.workflows.prices import ingest_price_polls

FEED_LOADS = Table(
    "feed_loads",
    {
        "target_table": "string",
        "poll_id": "bigint",
        "list_path": "string",
        "system_update_time": "timestamp_ntz",
        "row_count": "bigint",
        "load_seconds": "double",
    },
)

# Takes polls, list paths and a target table. Returns the new poll log entries and appended rows.
Parser = Callable[[Transaction, DataFrame, Column, str], tuple[DataFrame, DataFrame]]
PARSERS: Mapping[str, Parser] = {
    "bikes": stage_listed_bikes,
    "prices": ingest_price_polls,
}


@dataclass(frozen=True)
class FeedKind:
    """Ingestion settings for the feeds in a `polls` table.

    The first of `list_paths` that is present and non-null is used. If `list_paths` is empty, the
    path comes from each poll's `list_path` column.
    """

    polls: Table
    parser: str
    target_table: str
    list_paths: tuple[str, ...] = ()


STANDARD_KINDS = (
    FeedKind(FEED_POLLS, "bikes", STAGING.name, ("data.bikes", "data.vehicles")),
    FeedKind(PLAN_POLLS, "prices", PRICING_PLANS.name),
)


def load_feeds(
    change: Transaction,
    kind: FeedKind,
    polls: DataFrame,
    parsers: Mapping[str, Parser] = PARSERS,
) -> None:
    """Load new documents from `polls` and log each with its batch's duration in seconds."""
    paths = F.lit([*kind.list_paths]) if kind.list_paths else F.array("list_path")
    start_time = time.perf_counter()
    poll_log, rows = parsers[kind.parser](change, polls, paths, kind.target_table)
    audit_columns = {
        "target_table": F.lit(kind.target_table),
        "row_count": F.col("row_count").cast("bigint"),
        "load_seconds": F.lit(time.perf_counter() - start_time),
    }
    load_log = change.append(
        FEED_LOADS, poll_log.filter("decision = 'accepted'").withColumns(audit_columns)
    )
    logged_count = load_log.agg(F.zeroifnull(F.sum("row_count"))).first()[0]
    appended_count = rows.count()
    if logged_count != appended_count:
        raise IntegrityError(
            f"{kind.target_table} got {appended_count} rows, but {logged_count} were logged"
        )
