"""Pure-Python reference implementation of loading and merging, one document and bike at a time."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta

import numpy as np

from spokewise.model import BIKE_KEY, BIKES, STAGING

_BOOLEAN_LITERALS = dict.fromkeys("true t yes y on 1".split(), True) | dict.fromkeys(
    "false f no n off 0".split(), False
)
_RENTAL_URI_COLUMNS = {"android": "rental_uri_android", "ios": "rental_uri_ios"}
_FIELDS = set(STAGING.columns) - {"system_update_time", *_RENTAL_URI_COLUMNS.values()}


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def get_key(row: dict, *columns: str) -> tuple:
    return tuple(row[column] for column in columns)


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[get_key(row, *columns)].append(row)
    return groups


def km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    lat1_rad, lat2_rad, delta_lon_rad = map(math.radians, (lat1, lat2, lon1 - lon2))
    haversine = (
        math.sin((lat1_rad - lat2_rad) / 2) ** 2
        + math.cos(lat1_rad) * math.cos(lat2_rad) * math.sin(delta_lon_rad / 2) ** 2
    )
    return (
        math.degrees(2 * math.asin(math.sqrt(min(1, max(0, haversine))))) * 111.18957696
    )


def cast_value(value, data_type: str):
    """Cast a string or JSON value to `data_type`, or return None. 'posix' parses epoch seconds."""
    if isinstance(value, bool):
        value = json.dumps(value)
    if not isinstance(value, str):
        return None
    text = value.strip(" ")
    if data_type == "string":
        return str(value)
    if data_type == "boolean":
        return _BOOLEAN_LITERALS.get(text.lower())
    if data_type == "int" and re.fullmatch(r"[+-]?[0-9]+", text):
        return int(text) if -(2**31) <= int(text) < 2**31 else None
    is_number = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    if data_type == "float" and is_number:
        return float(np.float32(text)) if abs(float(text)) < 2**128 - 2**103 else None
    if data_type == "double" and is_number:
        return float(text) if np.isfinite(float(text)) else None
    if data_type == "posix" and re.fullmatch(r"[0-9]{1,10}", text):
        return datetime(1970, 1, 1) + timedelta(seconds=int(text))
    if data_type == "timestamp_ntz" and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII
    ):
        try:
            return datetime(*map(int, re.split("[-: ]", text)))
        except ValueError:
            return None
    return None


def cast_staging_row(record: dict, timestamp_type: str = "posix") -> dict:
    return {
        column: cast_value(
            record.get(column),
            timestamp_type if data_type == "timestamp_ntz" else data_type,
        )
        for column, data_type in STAGING.types.items()
    }


def parse_payload(payload: str | None) -> dict | None:
    """Parse the payload, returning None unless it is a well-formed JSON object."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            payload or "",
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _as_dict(value) -> dict:
    return value if isinstance(value, dict) else {}


def extract_bike_list(envelope: dict | None) -> list | None:
    bikes = _as_dict(_as_dict(envelope).get("data")).get("bikes")
    return bikes if isinstance(bikes, list) else None


def flatten_fields(fields: dict, prefix: str = "") -> Iterator[tuple[str, object]]:
    for name, value in fields.items():
        if isinstance(value, dict):
            yield from flatten_fields(value, f"{prefix}{name}.")
        else:
            yield prefix + name, value


def extract_standard_fields(envelope: dict, item) -> dict:
    rental_uris = _as_dict(_as_dict(item).get("rental_uris"))
    return {
        "system_update_time": envelope.get("last_updated"),
        **{field: _as_dict(item).get(field) for field in _FIELDS},
        **{
            column: rental_uris.get(field)
            for field, column in _RENTAL_URI_COLUMNS.items()
        },
    }


def _find_row_error(records: list[dict], timestamp_type: str = "posix") -> str | None:
    rows = [cast_staging_row(record, timestamp_type) for record in records]
    if any(
        record.get(column) is None for record in records for column in STAGING.required
    ):
        return "missing_value"
    for record, row in zip(records, rows):
        if any(
            row[column] is None and record.get(column) is not None for column in row
        ):
            return "bad_value"
    return "duplicate_bike" if len(group_rows(rows, *STAGING.key)) < len(rows) else None


def verdict(payload: str | None) -> str:
    envelope = parse_payload(payload)
    if envelope is None:
        return "unreadable"
    bikes = extract_bike_list(envelope)
    header = cast_value(envelope.get("last_updated"), "posix"), cast_value(
        envelope.get("ttl"), "int"
    )
    if (
        None in header
        or bikes is None
        or not all(isinstance(item, dict) for item in bikes)
    ):
        return "bad_envelope"
    if not bikes:
        return "empty"
    for item in bikes:
        rental_uris = _as_dict(item.get("rental_uris"))
        if (
            item.keys() - _FIELDS - {"rental_uris"}
            or rental_uris.keys() - _RENTAL_URI_COLUMNS
        ):
            return "unknown_field"
    return (
        _find_row_error([extract_standard_fields(envelope, item) for item in bikes])
        or "valid"
    )


def standard_rows(poll: dict) -> list[dict]:
    """Parse a standard-layout poll into staging rows, or return an empty list if it is invalid."""
    if verdict(poll["payload"]) != "valid":
        return []
    envelope = parse_payload(poll["payload"])
    return [
        cast_staging_row(extract_standard_fields(envelope, item))
        for item in extract_bike_list(envelope)
    ]


def parse_configured_poll(poll: dict, config: dict | None) -> list[dict]:
    """Parse a poll into staging rows using `config`, or return an empty list on failure."""
    envelope = parse_payload(poll["payload"])
    if (
        not config
        or not extract_bike_list(envelope)
        or cast_value(envelope.get("ttl"), "int") is None
    ):
        return []
    if set(config["timestamp_conversion"]) != {"system_update_time", "last_reported"}:
        return []
    name_mapping = dict(
        get_key(entry, "source_field", "target_column")
        for entry in config["name_mapping"][::-1]
    )
    records = []
    for item in extract_bike_list(envelope):
        fields = [
            *flatten_fields(_as_dict(item)),
            ("last_updated", envelope.get("last_updated")),
        ]
        records.append({name_mapping.get(name, name): value for name, value in fields})
        if len(records[-1]) < len(fields) or records[-1].keys() - STAGING.types:
            return []
    return (
        []
        if _find_row_error(records)
        else [cast_staging_row(record) for record in records]
    )


def classify_polls(
    polls: list[dict], parse_poll=standard_rows
) -> Iterator[tuple[dict, str, datetime, list]]:
    """Yield (poll, decision, previous watermark, rows) for each poll in arrival order."""
    watermarks = {}
    for poll in sorted(polls, key=lambda poll: get_key(poll, "fetched_at", "poll_id")):
        rows = parse_poll(poll)
        watermark = watermarks.get(poll["feed_id"])
        if not rows:
            decision = "invalid"
        elif watermark is None or rows[0]["system_update_time"] > watermark:
            decision, watermarks[poll["feed_id"]] = (
                "accepted",
                rows[0]["system_update_time"],
            )
        else:
            decision = (
                "repeat" if rows[0]["system_update_time"] == watermark else "older"
            )
        yield poll, decision, watermark, rows


def snapshots_from_polls(
    polls: list[dict], parse_poll=standard_rows
) -> list[list[dict]]:
    accepted = (
        rows
        for _, decision, _, rows in classify_polls(polls, parse_poll)
        if decision == "accepted"
    )
    return [
        snapshot
        for rows in accepted
        for snapshot in group_rows(rows, "system_id").values()
    ]


def snapshots_from_staging(rows: list[dict]) -> list[list[dict]]:
    groups = group_rows(rows, "system_update_time", "system_id")
    return [groups[key] for key in sorted(groups)]


def accepted_load_rows(load_rows: list[dict], staging_rows: list[dict]) -> list[dict]:
    seen_keys = set(group_rows(staging_rows, *STAGING.key))
    accepted = []
    for (load_id,), records in sorted(group_rows(load_rows, "load_id").items()):
        if not _find_row_error(records, "timestamp_ntz"):
            rows = [
                {"load_id": load_id} | cast_staging_row(record, "timestamp_ntz")
                for record in records
            ]
            keys = set(group_rows(rows, *STAGING.key))
            if not keys & seen_keys:
                accepted += rows
            seen_keys |= keys
    return accepted


def merged(
    snapshots: list[list[dict]], stored_bikes: list[dict], stored_trips: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Apply the snapshots in order and return the resulting bikes and trips."""
    fleets = defaultdict(dict)
    trips = defaultdict(dict)
    for bike in stored_bikes:
        fleets[bike["system_id"]][bike["bike_id"]] = dict(bike)
    for trip in stored_trips:
        trips[get_key(trip, *BIKE_KEY)][trip["start_time"]] = dict(trip)
    for snapshot in snapshots:
        fleet = fleets[snapshot[0]["system_id"]]
        for row in snapshot:
            _apply_listing(row, fleet, trips[get_key(row, *BIKE_KEY)])
        for bike_id in fleet.keys() - {row["bike_id"] for row in snapshot}:
            _apply_absence(fleet[bike_id], trips[get_key(fleet[bike_id], *BIKE_KEY)])
    return (
        [bike for fleet in fleets.values() for bike in fleet.values()],
        [trip for bike_trips in trips.values() for trip in bike_trips.values()],
    )


def _apply_listing(row: dict, fleet: dict, trips: dict) -> None:
    existing_bike = fleet.get(row["bike_id"])
    if existing_bike and not existing_bike["is_free"] and trips:
        latest_trip = trips[max(trips)]
        latest_trip.update(
            end_time=row["last_reported"], end_lat=row["lat"], end_lon=row["lon"]
        )
    since = min(
        row["last_reported"],
        (existing_bike and existing_bike["free_state_start"]) or datetime.max,
    )
    state = row | {"is_free": True, "free_state_start": since}
    fleet[row["bike_id"]] = {column: state[column] for column in BIKES.columns}


def _apply_absence(bike: dict, trips: dict) -> None:
    if bike["is_free"]:
        trips[bike["last_reported"]] = {
            **{column: bike[column] for column in (*BIKE_KEY, "pricing_plan_id")},
            **dict.fromkeys(("end_time", "end_lat", "end_lon")),
            "start_time": bike["last_reported"],
            "start_lat": bike["lat"],
            "start_lon": bike["lon"],
        }
    bike.update(is_free=False, free_state_start=None)


def bike_totals(trips: list[dict], since: datetime) -> list[dict]:
    completed_trips = (
        trip for trip in trips if trip["end_time"] and trip["start_time"] > since
    )
    totals = []
    for (system_id, bike_id), bike_trips in group_rows(
        completed_trips, *BIKE_KEY
    ).items():
        endpoints = [
            get_key(trip, "start_lat", "start_lon", "end_lat", "end_lon")
            for trip in bike_trips
        ]
        distances = [
            km(*coordinates) for coordinates in endpoints if None not in coordinates
        ]
        durations = [trip["end_time"] - trip["start_time"] for trip in bike_trips]
        totals.append(
            {
                "system_id": system_id,
                "bike_id": bike_id,
                "total_distance": sum(distances) if distances else None,
                "total_seconds": sum(
                    duration.total_seconds() for duration in durations
                ),
                "total_trip_count": len(bike_trips),
            }
        )
    return totals


def find_nearby_bikes(
    bikes: list[dict], since: datetime, max_meters: float = 500_000
) -> list[dict]:
    output_columns = (
        *BIKE_KEY,
        "lat",
        "lon",
        "vehicle_type_id",
        "current_range_meters",
        "free_state_start",
    )
    nearby_bikes = []
    for bike in bikes:
        distance = 1000 * km(48.731243, 2.171251, bike["lat"], bike["lon"])
        is_rentable = get_key(bike, "is_free", "is_reserved", "is_disabled") == (
            True,
            False,
            False,
        )
        if (
            is_rentable
            and (bike["free_state_start"] or since) > since
            and distance < max_meters
        ):
            nearby_bikes.append(
                {column: bike[column] for column in output_columns}
                | {"distance": distance}
            )
    return nearby_bikes
