"""Defaults and parsing for the parameters of search and statistics web requests."""

import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.conversion import to_int, to_number

DEFAULT_HOUR_WINDOW = 24.0


@dataclass(frozen=True)
class Search:
    """A search for free bikes: a point, minutes since they became free, and a radius in metres."""

    lat: float = 48.731243
    lon: float = 2.171251
    free_since: float = 1440.0
    max_distance: int = 500_000

    def __post_init__(self) -> None:
        if not all(map(math.isfinite, astuple(self))):
            raise ValueError(f"search parameters must be finite numbers: {self}")


DEFAULT_SEARCH = Search()


def parse_searches(request_log: DataFrame) -> DataFrame:
    """Parse and deduplicate logged searches, using defaults for missing or invalid parameters."""
    parsers = {
        "lat": _to_angle,
        "lon": _to_angle,
        "free_since": to_number,
        "max_distance": to_int,
    }
    parameters = {
        name: F.coalesce(parse(name), F.lit(getattr(DEFAULT_SEARCH, name)))
        for name, parse in parsers.items()
    }
    return request_log.withColumns(parameters).distinct()


def parse_stats_requests(request_log: DataFrame) -> DataFrame:
    """Parse and deduplicate logged statistics requests, each with its window in hours."""
    hours = F.coalesce(to_number("hour_window"), F.lit(DEFAULT_HOUR_WINDOW))
    return request_log.withColumn("hour_window", hours).distinct()


def _to_angle(text: str) -> Column:
    """Parse degrees modulo 360, which keeps the position and avoids precision loss in distances."""
    return to_number(text) % 360
