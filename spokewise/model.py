"""Table schemas: columns, types, keys and not-null constraints."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition. Columns that are not listed as `optional` must never be null."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [column for column in self.types if column not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


# Bike ids are not unique across systems, so a composite key is required.
BIKE_KEY = ("system_id", "bike_id")
SNAPSHOT_KEY = ("system_id", "system_update_time")

# Attributes of each bike listed in a snapshot. All timestamps are timezone-naive UTC.
LISTING_TYPES = {
    "lat": "float",
    "lon": "float",
    "is_reserved": "boolean",
    "is_disabled": "boolean",
    "vehicle_type_id": "string",
    "last_reported": "timestamp_ntz",
    "current_range_meters": "int",
    "station_id": "string",
    "pricing_plan_id": "string",
    "rental_uri_android": "string",
    "rental_uri_ios": "string",
}
BIKE_KEY_TYPES = dict.fromkeys(BIKE_KEY, "string")

STAGING = Table(
    "current_free_bikes",
    {"system_update_time": "timestamp_ntz", **BIKE_KEY_TYPES, **LISTING_TYPES},
    key=("system_update_time", *BIKE_KEY),
    optional=("station_id",),
)

BIKES = Table(
    "bikes",
    {
        **BIKE_KEY_TYPES,
        **LISTING_TYPES,
        "is_free": "boolean",
        "free_state_start": "timestamp_ntz",
    },
    key=BIKE_KEY,
    optional=("is_reserved", "is_disabled", "station_id", "free_state_start"),
)

TRIPS = Table(
    "trips",
    {
        **BIKE_KEY_TYPES,
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "start_lat": "float",
        "start_lon": "float",
        "end_lat": "float",
        "end_lon": "float",
        "pricing_plan_id": "string",
    },
    key=(*BIKE_KEY, "start_time"),
    optional=("end_time", "end_lat", "end_lon"),
)

FEED_POLLS = Table(
    "feed_polls",
    {
        "poll_id": "bigint",
        "feed_id": "bigint",
        "config_name": "string",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
    key=("poll_id",),
    optional=("payload",),
)

WATCHER_CONFIGS = Table(
    "watcher_configs",
    {
        "config_name": "string",
        "name_mapping": "array<struct<source_field: string, target_column: string>>",
        "timestamp_conversion": "array<string>",
        "target_table": "string",
        "sql_function": "string",
        "list_path": "string",
    },
    key=("config_name",),
    optional=("sql_function", "list_path"),
)

LOAD_ROWS = Table(
    "load_rows",
    {
        "load_id": "bigint",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(STAGING.types, "string"),
    },
    optional=tuple(STAGING.types),
)

_REQUEST_TYPES = {"request_id": "bigint", "requested_at": "timestamp_ntz"}
SEARCH_PARAMETERS = ("lat", "lon", "free_since", "max_distance")
STATS_PARAMETERS = ("hour_window", *BIKE_KEY)

BIKE_SEARCHES = Table(
    "bike_searches",
    {**_REQUEST_TYPES, **dict.fromkeys(SEARCH_PARAMETERS, "string")},
    optional=SEARCH_PARAMETERS,
)

STATS_REQUESTS = Table(
    "stats_requests",
    {**_REQUEST_TYPES, **dict.fromkeys(STATS_PARAMETERS, "string")},
    optional=STATS_PARAMETERS,
)

ARCHIVE_STRETCHES = Table(
    "archive_stretches",
    {
        **BIKE_KEY_TYPES,
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "snapshot_count": "bigint",
        **LISTING_TYPES,
    },
    optional=("station_id",),
)

ARCHIVE_TIMES = Table(
    "archive_times", {column: STAGING.types[column] for column in SNAPSHOT_KEY}
)

PLAN_POLLS = Table(
    "plan_polls",
    {
        "poll_id": "bigint",
        "system_id": "string",
        "list_path": "string",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
    key=("poll_id",),
    optional=("payload",),
)

# A plan charges its base price once per trip, plus each segment's rate at every interval boundary passed.
_PRICING_SEGMENTS_TYPE = "array<struct<segment_start: int, segment_end: int, segment_interval: int, rate: double>>"
PLAN_TERM_TYPES = {
    "currency": "string",
    "price": "double",
    "per_min_pricing": _PRICING_SEGMENTS_TYPE,
    "per_km_pricing": _PRICING_SEGMENTS_TYPE,
}
_PLAN_KEY_TYPES = {"system_id": "string", "plan_id": "string"}

PRICING_PLANS = Table(
    "pricing_plans",
    {
        "poll_id": "bigint",
        "system_update_time": "timestamp_ntz",
        **_PLAN_KEY_TYPES,
        **PLAN_TERM_TYPES,
    },
    key=("system_update_time", *_PLAN_KEY_TYPES),
)

PRICE_PERIODS = Table(
    "price_periods",
    {
        **_PLAN_KEY_TYPES,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        **PLAN_TERM_TYPES,
    },
    key=(*_PLAN_KEY_TYPES, "valid_from"),
    optional=("valid_to",),
)

TRIP_FARES = Table(
    "trip_fares",
    {
        **{column: TRIPS.types[column] for column in (*TRIPS.key, "pricing_plan_id")},
        "status": "string",
        "currency": "string",
        "fare": "double",
    },
    key=TRIPS.key,
    optional=("currency", "fare"),
)
