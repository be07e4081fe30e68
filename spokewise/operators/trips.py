"""Per-trip metrics and window operations over each bike's trips, ordered by start time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    to_utc_date,
    period_index,
    interval_to_seconds,
)
from spokewise.functions.columns import first_matching_label, is_true
from spokewise.functions.geo import (
    KM_PER_MILE,
    NAUTICAL_MILES_PER_MILE,
    has_gps_fix,
    distance_meters,
    miles,
)
from spokewise.functions.terms import (
    TRIP_ENDPOINT_COLUMNS,
    is_closed,
    has_valid_endpoints,
    has_positive_duration,
    trip_km,
    trip_seconds,
)
from spokewise.model import BIKE_KEY, TRIPS
from spokewise.operators.skew import (
    get_block_for_hot_keys,
    running_max_before,
    running_sum,
)

MIN_MOVE_KM = 0.05
MAX_SPEED_KMH = 45

_START_TIME_ORDER = ("start_time",)


def get_latest_trips(trips: DataFrame) -> DataFrame:
    """Return each bike's latest trip by start time, which the bike's next return would close."""
    values = F.struct(*(column for column in TRIPS.columns if column not in BIKE_KEY))
    return (
        trips.groupBy(*BIKE_KEY)
        .agg(
            F.max_by(values, "start_time").alias("trip"),
            F.count("*").alias("trip_count"),
        )
        .select(
            *BIKE_KEY,
            "trip.*",
            F.isnull("trip.end_time").alias("is_open"),
            "trip_count",
        )
    )


def compute_trip_distances(trips: DataFrame) -> DataFrame:
    """Compute each trip's duration and straight-line distance in miles, km and nautical miles."""
    return trips.withColumn("miles", miles(*TRIP_ENDPOINT_COLUMNS)).select(
        *TRIPS.key,
        "miles",
        (F.col("miles") * KM_PER_MILE).alias("km"),
        (F.col("miles") * NAUTICAL_MILES_PER_MILE).alias("nautical_miles"),
        trip_seconds().alias("duration_seconds"),
    )


def with_verdicts(trips: DataFrame) -> DataFrame:
    """Add a `verdict` column with each trip's first failed quality check, or 'ok' if all pass."""
    failure_conditions = {
        "open": ~is_closed(),
        "no_position": ~has_valid_endpoints(),
        "not_forward": ~has_positive_duration(),
        "overlap": F.col("start_time") < F.col("busy_until"),
        "no_move": F.col("km") < MIN_MOVE_KM,
        "too_fast": F.col("km") * HOUR.total_seconds() > trip_seconds() * MAX_SPEED_KMH,
    }
    enriched = _with_busy_until(trips, _get_skew_block(trips)).withColumn(
        "km", trip_km()
    )
    return enriched.select(
        *trips.columns,
        first_matching_label(failure_conditions, otherwise="ok").alias("verdict"),
    )


def find_relocations(trips: DataFrame, min_meters: float = 200) -> DataFrame:
    """Find trips that start more than `min_meters` from where the bike's previous trip ended."""
    trip_end = F.struct("start_time", "end_time", "end_lat", "end_lon")
    dropoff_cols = ("parked.end_lat", "parked.end_lon")
    pickup_cols = ("start_lat", "start_lon")
    return (
        running_max_before(
            trips, BIKE_KEY, _get_skew_block(trips), _START_TIME_ORDER, parked=trip_end
        )
        .filter(
            F.isnotnull("parked.end_time")
            & has_gps_fix(*dropoff_cols)
            & has_gps_fix(*pickup_cols)
        )
        .select(
            *TRIPS.key,
            F.col("parked.end_time").alias("parked_at"),
            distance_meters(*dropoff_cols, *pickup_cols).alias("moved_meters"),
        )
        .filter(F.col("moved_meters") > min_meters)
    )


def daily_utilization(trips: DataFrame) -> DataFrame:
    """Compute each bike's rental time per day without double-counting overlapping trips."""
    days = F.sequence(
        to_utc_date("start_time"), to_utc_date(F.col("end_time") - F.lit(MICROSECOND))
    )
    day_start = F.col("trip_date").cast("timestamp_ntz")
    clipped_start = F.greatest("start_time", "busy_until", day_start)
    clipped_end = F.greatest(clipped_start, F.least("end_time", day_start + F.lit(DAY)))
    rented_seconds = interval_to_seconds(F.sum(clipped_end - clipped_start))
    return (
        _with_busy_until(trips.filter(has_positive_duration()), _get_skew_block(trips))
        .withColumn("trip_date", F.explode(days))
        .groupBy(*BIKE_KEY, "trip_date")
        .agg(
            rented_seconds.alias("rented_seconds"),
            (rented_seconds / DAY.total_seconds()).alias("utilization"),
            F.count("*").alias("trip_count"),
        )
    )


def chains(trips: DataFrame, max_stop: timedelta = 15 * MINUTE) -> DataFrame:
    """Sessionize each bike's trips, chaining those that overlap or are at most `max_stop` apart."""
    block = _get_skew_block(trips)
    valid_trips = _with_busy_until(trips.filter("end_time >= start_time"), block)
    continues_chain = is_true(
        F.col("start_time") <= F.col("busy_until") + F.lit(max_stop)
    )
    new_chain_start = F.when(~continues_chain, F.col("start_time"))
    return (
        running_max_before(
            valid_trips,
            BIKE_KEY,
            block,
            _START_TIME_ORDER,
            last_opened_at=new_chain_start,
        )
        .withColumn("chain_start", F.coalesce(new_chain_start, "last_opened_at"))
        .groupBy(*BIKE_KEY, "chain_start")
        .agg(
            F.max("end_time").alias("chain_end"),
            F.count("*").alias("trip_count"),
            F.sum(trip_km()).alias("total_distance"),
        )
    )


def odometers(trips: DataFrame, service_km: float = 50) -> DataFrame:
    """Compute each bike's cumulative distance and flag trips that cross a service interval."""
    distance_km = F.when(has_valid_endpoints(), trip_km()).otherwise(0)
    trip_distances = trips.filter(is_closed()).select(
        *TRIPS.key, distance_km.alias("km")
    )
    sums = {"trip_number": F.lit(1), "odometer_km": F.col("km")}
    end_km = F.col("odometer_km")
    start_km = F.col("odometer_km") - F.col("km")
    return (
        running_sum(
            trip_distances, BIKE_KEY, _get_skew_block(trips), _START_TIME_ORDER, **sums
        )
        .withColumn(
            "service_due", F.floor(end_km / service_km) > F.floor(start_km / service_km)
        )
        .drop("km")
    )


def _get_skew_block(trips: DataFrame) -> Column | None:
    """Return an hourly block for hot bike IDs (e.g. a feed's placeholder), or None if no skew."""
    return get_block_for_hot_keys(trips, BIKE_KEY, period_index("start_time", HOUR))


def _with_busy_until(trips: DataFrame, block: Column | None) -> DataFrame:
    """Add `busy_until`, the latest end time among the bike's trips that started earlier."""
    return running_max_before(
        trips, BIKE_KEY, block, _START_TIME_ORDER, busy_until=F.col("end_time")
    )
