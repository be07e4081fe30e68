"""Proximity searches for free bikes around a point, each logged request, or other bikes."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import (
    HOUR,
    MINUTE,
    subtract_interval,
    period_index,
    timestamp_literal,
)
from spokewise.functions.columns import is_true
from spokewise.functions.geo import METERS_PER_DEGREE, has_gps_fix, distance_meters
from spokewise.functions.terms import is_available, is_rentable
from spokewise.model import BIKE_KEY, SNAPSHOT_KEY
from spokewise.operators.proximity import (
    UNBOUNDED_RADIUS,
    JoinCriteria,
    join_sites_within_radius,
)
from spokewise.operators.requests import DEFAULT_SEARCH, Search
from spokewise.operators.skew import (
    BATCH_COLUMNS,
    join_lookup,
    with_list_position,
    with_position_in_group,
)
from spokewise.operators.timeline import find_departures, build_snapshot_timeline
from spokewise.sources.scratch import checkpoint_reliably

FOUND_BIKE_COLUMNS = (
    *BIKE_KEY,
    "lat",
    "lon",
    "vehicle_type_id",
    "current_range_meters",
    "distance",
    "free_state_start",
)
NEAREST_FIRST_ORDER = ("distance", *BIKE_KEY)

_POINT_COLUMNS = ("lat", "lon")
_SITE_COLUMNS = ("site_lat", "site_lon")
# Allows for the rounding of latitudes to 32-bit floats.
_BAND_TOLERANCE_DEGREES = 1e-4
_TOWN_METERS = 15_000
_UNBOUNDED_PERIOD = 2**62


def get_rentable_with_distance(
    bikes: DataFrame, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return all searchable bikes with their `distance` in metres from the search point."""
    distance = distance_meters(F.lit(search.lat), F.lit(search.lon), *_POINT_COLUMNS)
    return (
        _filter_searchable_bikes(bikes)
        .withColumn("distance", distance)
        .select(*FOUND_BIKE_COLUMNS)
    )


def free_bikes_near(
    bikes: DataFrame, now: datetime, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return rentable bikes within the radius that became free in the last `free_since` minutes."""
    since = subtract_interval(timestamp_literal(now), F.lit(search.free_since), MINUTE)
    return (
        get_rentable_with_distance(bikes.filter(_in_latitude_band(search)), search)
        .filter(F.col("free_state_start") > since)
        .filter(F.col("distance") < search.max_distance)
    )


def rank_by_distance(matches: DataFrame) -> DataFrame:
    """Sort and rank the results of a single search by distance."""
    return with_list_position(matches, NEAREST_FIRST_ORDER)


def evaluate_searches(searches: DataFrame, bikes: DataFrame) -> DataFrame:
    """Return `free_bikes_near` results for each parsed search at its own time, ranked per request.

    Each cell records the latest hour in which one of its bikes became free, so a search over the
    last few minutes prunes most bikes even at a very full station.
    """
    sites = _as_sites(_filter_searchable_bikes(bikes)).withColumn(
        "hour", period_index("free_state_start", HOUR)
    )
    probes = searches.select(
        "request_id",
        *_POINT_COLUMNS,
        F.col("max_distance").alias("radius"),
        subtract_interval("requested_at", "free_since", MINUTE).alias("since"),
    ).withColumn("since_hour", period_index("since", HOUR))
    criteria = JoinCriteria(
        condition=F.expr("hour >= since_hour"),
        rising=["hour"],
        min_cell_meters=_TOWN_METERS,
    )
    matches = (
        join_sites_within_radius(probes, sites, criteria, batch_by="request_id")
        .filter("free_state_start > since")
        .withColumns({"lat": F.col("site_lat"), "lon": F.col("site_lon")})
        .select("request_id", *FOUND_BIKE_COLUMNS, *BATCH_COLUMNS)
    )
    return with_position_in_group(
        matches, "request_id", NEAREST_FIRST_ORDER, in_batches=True
    )


def nearest_bikes(searches: DataFrame, bikes: DataFrame, count: int = 3) -> DataFrame:
    """Return the `count` nearest rentable bikes for each parsed search, with no distance limit."""
    # Ties at one position are broken by id, so only the first `count` bikes there can be returned.
    rank_by_id = F.row_number().over(
        Window.partitionBy(*_SITE_COLUMNS).orderBy(*BIKE_KEY)
    )
    candidates = checkpoint_reliably(
        _as_sites(bikes.filter(is_rentable()).select(*BIKE_KEY, *_POINT_COLUMNS))
        .withColumn("place", rank_by_id)
        .filter(F.col("place") <= count)
    )
    requests = checkpoint_reliably(searches.select("request_id", *_POINT_COLUMNS))
    # An open web page repeats its search, so deduplicate the points before the lookup.
    points = requests.select(
        *_POINT_COLUMNS, F.lit(UNBOUNDED_RADIUS).alias("radius")
    ).distinct()
    distance_rank = F.row_number().over(
        Window.partitionBy(*_POINT_COLUMNS).orderBy(*NEAREST_FIRST_ORDER)
    )
    nearest = checkpoint_reliably(
        join_sites_within_radius(points, candidates, nearest=count)
        .select(
            *_POINT_COLUMNS, distance_rank.alias("list_position"), *BIKE_KEY, "distance"
        )
        .filter(F.col("list_position") <= count)
    )
    return join_lookup(
        requests, nearest, _POINT_COLUMNS, spread_by=["request_id"]
    ).drop(*_POINT_COLUMNS)


def count_neighbours(bikes: DataFrame, radius_meters: float = 250) -> DataFrame:
    """Count each rentable bike's neighbours within the radius, with the distance to the nearest."""
    located_bikes = bikes.filter(is_rentable() & has_gps_fix(*_POINT_COLUMNS)).select(
        *BIKE_KEY, *_POINT_COLUMNS
    )
    probes = located_bikes.select(
        *_POINT_COLUMNS, F.lit(radius_meters).alias("radius")
    ).distinct()
    is_self_match = F.expr("site_lat = lat AND site_lon = lon AND weight = 1")
    position_stats = checkpoint_reliably(
        join_sites_within_radius(
            probes, _aggregate_sites(located_bikes), nearest=2, count_rest=True
        )
        .groupBy(*_POINT_COLUMNS)
        .agg(
            (F.sum("weight") - 1).alias("neighbour_count"),
            F.min(F.when(~is_self_match, F.col("distance"))).alias("nearest_meters"),
        )
    )
    return join_lookup(
        located_bikes, position_stats, _POINT_COLUMNS, spread_by=BIKE_KEY
    ).drop(*_POINT_COLUMNS)


def replay_searches(searches: DataFrame, rows: DataFrame) -> DataFrame:
    """Replay each parsed search against the snapshots that were current at its request time.

    The point-in-time join is bucketed by the hours in which each snapshot was current. The few that
    were current for more than a day, such as each system's latest, share one extra period instead.
    """
    validity_columns = ("system_update_time", "next_snapshot")
    first_hour, last_hour = (period_index(column, HOUR) for column in validity_columns)
    hours = F.when(last_hour - first_hour <= 24, F.sequence(first_hour, last_hour))
    periods = F.explode(hours.otherwise(F.lit([_UNBOUNDED_PERIOD])))
    timeline = checkpoint_reliably(
        build_snapshot_timeline(rows).select("system_id", *validity_columns)
    )
    available_bikes = join_lookup(
        rows.filter(is_available()), timeline, SNAPSHOT_KEY, spread_by=["bike_id"]
    )
    sites = _as_sites(available_bikes.select(*_POINT_COLUMNS, *validity_columns))
    request_periods = F.array(
        period_index("requested_at", HOUR), F.lit(_UNBOUNDED_PERIOD)
    )
    probes = searches.filter(F.isnotnull("request_id")).select(
        "request_id",
        "requested_at",
        *_POINT_COLUMNS,
        F.col("max_distance").alias("radius"),
        F.explode(request_periods).alias("period"),
    )
    has_started, has_ended = (
        is_true(F.col(column) <= F.col("requested_at")) for column in validity_columns
    )
    criteria = JoinCriteria(
        condition=has_started & ~has_ended,
        layers=validity_columns,
        on_layers={"period": periods},
        min_cell_meters=_TOWN_METERS,
    )
    matches = join_sites_within_radius(
        probes, sites, criteria, nearest=1, count_rest=True
    )
    aggregations = (
        F.sum("weight").alias("match_count"),
        F.min("distance").alias("nearest_meters"),
    )
    return _aggregate_per_request(searches, matches, *aggregations)


def count_pickups_after_searches(
    searches: DataFrame,
    rows: DataFrame,
    radius_meters: float = 300,
    max_delay: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Count the nearby bikes that left the feed within `max_delay` after each parsed search."""
    pickups = find_departures(rows).withColumnRenamed("next_snapshot", "picked_at")
    sites = checkpoint_reliably(
        _aggregate_sites(pickups, "picked_at").withColumn(
            "period", period_index("picked_at", max_delay)
        )
    )
    request_period = period_index("requested_at", max_delay)
    probes = searches.select(
        "request_id",
        "requested_at",
        *_POINT_COLUMNS,
        F.lit(radius_meters).alias("radius"),
        F.explode(F.array(request_period, request_period + 1)).alias("period"),
    )
    delay = F.col("picked_at") - F.col("requested_at")
    is_in_window = (delay > F.lit(timedelta(0))) & (delay <= F.lit(max_delay))
    criteria = JoinCriteria(on=["period"], condition=is_in_window, layers=["picked_at"])
    matches = join_sites_within_radius(
        probes, sites, criteria, nearest=0, count_rest=True
    )
    aggregations = (
        F.sum("weight").alias("pickup_count"),
        F.min("picked_at").alias("first_pickup_at"),
    )
    return _aggregate_per_request(searches, matches, *aggregations)


def _filter_searchable_bikes(bikes: DataFrame) -> DataFrame:
    columns = [column for column in FOUND_BIKE_COLUMNS if column != "distance"]
    return bikes.filter(is_rentable() & F.isnotnull("free_state_start")).select(
        *columns
    )


def _in_latitude_band(search: Search) -> Column:
    """Build a filter for Parquet predicate pushdown. Latitudes past a pole wrap and always pass."""
    if abs(search.lat) > 90:
        return F.lit(True)
    margin = search.max_distance / METERS_PER_DEGREE + _BAND_TOLERANCE_DEGREES

    def is_lat_between(south: float, north: float) -> Column:
        return F.col("lat").between(
            F.lit(south).cast("float"), F.lit(north).cast("float")
        )

    return is_lat_between(search.lat - margin, search.lat + margin) | ~is_lat_between(
        -90, 90
    )


def _as_sites(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed(dict(zip(_POINT_COLUMNS, _SITE_COLUMNS))).withColumn(
        "weight", F.lit(1)
    )


def _aggregate_sites(rows: DataFrame, *group_keys: str) -> DataFrame:
    """Count rows per position, so that all bikes at a station become a single weighted site."""
    return (
        _as_sites(rows)
        .groupBy(*_SITE_COLUMNS, *group_keys)
        .agg(F.sum("weight").alias("weight"))
    )


def _aggregate_per_request(
    searches: DataFrame, matches: DataFrame, *aggregations: Column
) -> DataFrame:
    """Aggregate matches per request, including requests with no matches."""
    placeholders = searches.select("request_id", F.lit(0).alias("weight"))
    return (
        matches.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("request_id")
        .agg(*aggregations)
    )
