"""Expose a store's tables as Spark SQL views."""

from spokewise.functions.geo import register_distance_function
from spokewise.model import (
    BIKES,
    PRICE_PERIODS,
    PRICING_PLANS,
    STAGING,
    TRIP_FARES,
    TRIPS,
)
from spokewise.sources.store import Version
from spokewise.workflows.feeds import FEED_WATERMARKS, POLL_LOG, QUARANTINED_POLLS
from spokewise.workflows.loads import LOAD_LOG, QUARANTINED_LOADS
from spokewise.workflows.parsers import FEED_LOADS
from spokewise.workflows.prices import PRICE_POLL_LOG, QUARANTINED_PRICE_POLLS
from spokewise.workflows.state import LATE_ROWS, read_trips

_PLAIN_TABLES = (
    BIKES,
    STAGING,
    POLL_LOG,
    FEED_WATERMARKS,
    QUARANTINED_POLLS,
    LOAD_LOG,
    QUARANTINED_LOADS,
    LATE_ROWS,
    FEED_LOADS,
    PRICE_POLL_LOG,
    QUARANTINED_PRICE_POLLS,
    PRICING_PLANS,
    PRICE_PERIODS,
    TRIP_FARES,
)


def register_views(version: Version) -> None:
    """Register temporary views of a version's tables and the `calculate_distance` SQL function."""
    register_distance_function(version.spark)
    read_trips(version).createOrReplaceTempView(TRIPS.name)
    for table in _PLAIN_TABLES:
        version.read(table).createOrReplaceTempView(table.name)
