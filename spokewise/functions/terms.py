"""Shared business rules and metrics, defined as expressions over the standard columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions.clock import interval_to_seconds
from spokewise.functions.geo import has_gps_fix, km

LOW_RANGE_METERS = 5000
TRIP_ENDPOINT_COLUMNS = ("start_lat", "start_lon", "end_lat", "end_lon")


def is_available() -> Column:
    """Check that a listed bike is not reserved or disabled. Null flags are not treated as false."""
    return ~F.col("is_reserved") & ~F.col("is_disabled")


def is_rentable() -> Column:
    """Check that a stored bike is free and available."""
    return F.col("is_free") & is_available()


def is_low_battery(range_column: str = "current_range_meters") -> Column:
    """Check for a low battery. Excludes a range of 0, which bikes without a motor report."""
    return F.col(range_column).between(1, LOW_RANGE_METERS - 1)


def is_closed() -> Column:
    """Check that a trip has ended."""
    return F.isnotnull("end_time")


def has_positive_duration() -> Column:
    """Check that a trip ends after it starts. A faulty bike clock can violate this."""
    return F.col("end_time") > F.col("start_time")


def has_valid_endpoints() -> Column:
    """Check that a trip is closed and both endpoints have a GPS fix."""
    return (
        is_closed()
        & has_gps_fix("start_lat", "start_lon")
        & has_gps_fix("end_lat", "end_lon")
    )


def trip_km() -> Column:
    """Return a trip's great-circle distance in kilometres, or null if it has no end position."""
    return km(*TRIP_ENDPOINT_COLUMNS)


def trip_seconds() -> Column:
    """Return a trip's duration in seconds (possibly negative), or null if it is still open."""
    return interval_to_seconds(F.col("end_time") - F.col("start_time"))


def trip_totals() -> list[Column]:
    """Return the `total_seconds` and `total_distance` aggregate expressions for trips."""
    return [
        F.sum(trip_seconds()).alias("total_seconds"),
        F.sum(trip_km()).alias("total_distance"),
    ]


def sum_subtotals(*subtotal_columns: str) -> list[Column]:
    """Return a sum expression for each subtotal column, preserving its name."""
    return [F.sum(column).alias(column) for column in subtotal_columns]
