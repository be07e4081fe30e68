"""Streaming jobs that ingest feed polls to keep bikes, trips and prices up to date."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokewise.streaming.runner import StreamTarget
from spokewise.workflows.feeds import ingest_by_config, ingest_polls
from spokewise.workflows.prices import ingest_price_polls


def watch_feeds(
    polls: DataFrame, target: StreamTarget, configs: DataFrame | None = None
) -> StreamingQuery:
    """Ingest a stream of polls from all feeds, using `configs` if given or the standard layout.

    Bikes, trips, per-feed watermarks, the poll log and the quarantine are committed atomically per
    batch, so readers see a consistent state and a restart neither loses nor duplicates a snapshot.
    """
    ingest = (
        ingest_polls if configs is None else partial(ingest_by_config, configs=configs)
    )
    return target.start(polls, ingest)


def watch_prices(polls: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Ingest a stream of pricing feed polls and maintain each plan's price history.

    The history and per-feed watermarks are committed atomically per batch.
    """
    return target.start(polls, ingest_price_polls)
