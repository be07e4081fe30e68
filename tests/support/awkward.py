"""Generate small input tables of edge cases. All data, including malformed text, is synthetic."""

import json
from datetime import datetime, timedelta
from random import Random

from spokewise.model import STAGING
from tests.support.by_hand import snapshots_from_staging
from tests.support.tables import (
    at_minute,
    make_bike,
    make_feed_document,
    listing,
    make_load_row,
    make_poll,
    make_trip,
)

# (lat, lon, spread) per system, in degrees. IDs collide if concatenated: "a" + "bc" == "ab" + "c".
_SYSTEM_AREAS = {
    "a": (48.73, 2.17, 0.02),
    "ab": (48.735, 2.175, 0.004),
    "A ": (-16.6, 180.0, 0.003),
    "Ørsø": (89.999, 20.0, 0.002),
    "equator": (0.0, 0.0, 0.015),
}
_BIKE_IDS = (
    "bc",
    "c",
    "C",
    "c ",
    "",
    "é",
    "e\u0301",
    "\uff5e",
    "\U0001f6b2",
    'x,"y"',
    "{z",
    "~1",
)
_RANGES = (0, 1, 4999, 5000, 14_999, 15_000, 18_500, 32_000, -5, 2**31 - 1)
_EDGE_CASE_NUMBERS = tuple(
    "| | 7 |+7|-0|7.|.5|1e2|12.5|3000000000|1e39|1e999".split("|")
)
_EDGE_CASE_STRINGS = tuple(
    "NaN|Infinity|1f|0x10|1_0|٣|7\n|\t7|48,7|YES| oFf |2".split("|")
)
_EDGE_CASE_TIMESTAMPS = (
    "2025-02-30 00:00:00",
    " 2025-06-03 01:00:00 ",
    "2025-06-03T01:00:00",
    "2025-06-03",
)
_EDGE_CASE_NESTING = ([], [1], {}, {"x": {}}, {"x": {"y": 1}}, "{}", "[1]")
_EDGE_CASE_JSON = (None, True, 0, 1.5, 1748822400000, *_EDGE_CASE_NESTING)

_STANDARD_NAME_MAPPING = {
    "last_updated": "system_update_time",
    "rental_uris.android": "rental_uri_android",
    "rental_uris.ios": "rental_uri_ios",
}
_NESTED_NAME_MAPPING = {"place.gps.lat": "lat", "place.gps.lng": "lon", "id": "bike_id"}


def config(name: str, extra_mapping: dict[str, str] | None = None, **overrides) -> dict:
    """Build a watcher config for the standard layout, with optional extra field mappings."""
    renames = (_STANDARD_NAME_MAPPING | (extra_mapping or {})).items()
    return {
        "config_name": name,
        "name_mapping": [
            {"source_field": source, "target_column": target}
            for source, target in renames
        ],
        "timestamp_conversion": ["last_reported", "system_update_time"],
        "target_table": STAGING.name,
        "sql_function": None,
    } | overrides


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    random = Random(seed)
    staging_rows = _generate_history(random)
    return {
        "current_free_bikes": staging_rows,
        "bikes": _generate_bikes(random),
        "trips": _generate_trips(random),
        "feed_polls": _generate_polls(random, _generate_history(random)),
        "watcher_configs": [
            config("standard", sql_function="aggregate_free_bikes"),
            config(
                "nested",
                _NESTED_NAME_MAPPING,
                target_table="other/../table",
                sql_function="",
            ),
            config("incomplete", timestamp_conversion=["system_update_time"]),
        ],
        "load_rows": _generate_load_rows(
            random, staging_rows + _generate_history(random)
        ),
        "bike_searches": _generate_requests(random, _generate_search_params),
        "stats_requests": _generate_requests(random, _generate_stats_params),
    }


def _generate_position(random: Random, system_id: str) -> tuple[float, float]:
    lat, lon, spread = _SYSTEM_AREAS[system_id]
    roll = random.random()
    if roll < 0.05:
        return 0.0, 0.0
    if roll > 0.3:
        lat = lat + random.uniform(-spread, spread)
        lon = lon + random.uniform(-spread, spread)
    return lat, lon - 360 if lon > 180 else lon


def _generate_listing_values(random: Random, system_id: str) -> dict:
    lat, lon = _generate_position(random, system_id)
    return {
        "system_id": system_id,
        "lat": lat,
        "lon": lon,
        "is_reserved": random.random() < 0.15,
        "is_disabled": random.random() < 0.15,
        "vehicle_type_id": random.choice(("ebike", "eBike", "classic")),
        "current_range_meters": random.choice(_RANGES),
        "station_id": random.choice((None, None, "", "north", "North")),
        "pricing_plan_id": random.choice(("day", "day", "Day")),
    }


def _generate_history(random: Random) -> list[dict]:
    rows = []
    for system_id in _SYSTEM_AREAS:
        snapshot_minutes = sorted(random.sample(range(0, 1440, 30), 22))
        for bike_id in _BIKE_IDS:
            values = _generate_listing_values(random, system_id)
            listing_probability = random.choice((0.3, 0.7, 0.95))
            has_bad_clock = random.random() < 0.4
            for minutes in snapshot_minutes:
                if random.random() < 0.4:
                    values = _generate_listing_values(random, system_id)
                last_reported = at_minute(minutes - random.choice((0, 1, 5, 60)))
                if has_bad_clock:
                    last_reported = random.choice(
                        (at_minute(60 * random.randint(-6, 6)), datetime(1970, 1, 1))
                    )
                if random.random() < listing_probability:
                    rows.append(
                        listing(minutes, bike_id, **values, last_reported=last_reported)
                    )
    random.shuffle(rows)
    return [*rows, listing(600.25, "c", system_id="seen once")]


def _generate_bikes(random: Random) -> list[dict]:
    bikes = [
        make_bike("c", system_id="silent", is_reserved=None, free_state_start=None)
    ]
    for system_id in _SYSTEM_AREAS:
        extra_bike_ids = [f"spare {i}" for i in range(400 if system_id == "ab" else 15)]
        for bike_id in (*_BIKE_IDS[:-2], *extra_bike_ids):
            values = _generate_listing_values(random, system_id)
            if random.random() < 0.1:
                values[random.choice(("is_reserved", "is_disabled"))] = None
            timestamps = [
                at_minute(-60 * hours) for hours in (0.0001, 1, 3, 24, 25, 72, 80)
            ]
            values["last_reported"] = random.choice(timestamps)
            values["free_state_start"] = random.choice((*timestamps, None))
            bikes.append(make_bike(bike_id, **values, is_free=random.random() < 0.8))
    return bikes


def _generate_trips(random: Random) -> list[dict]:
    trips = [make_trip("c", -50, None, system_id="silent")]
    durations = (None, -0.2, 0, 0.01, 7.5, 15, 15, 30, 45, 60, 120, 1440, 4000)
    start_minutes = [*range(-21 * 1440, -1500, 360), *range(-1500, 30, 30)]
    for system_id in _SYSTEM_AREAS:
        for bike_id in _BIKE_IDS[1:]:
            for start in random.sample(start_minutes, random.choice((1, 10, 40))):
                duration = random.choice(durations)
                row = make_trip(
                    bike_id, start, None if duration is None else start + duration
                )
                row["start_lat"], row["start_lon"] = _generate_position(
                    random, system_id
                )
                row["end_lat"], row["end_lon"] = _generate_position(random, system_id)
                if random.random() < 0.15:
                    row[random.choice(("end_lat", "end_lon"))] = None
                trips.append(row | {"system_id": system_id})
    return trips


def _generate_polls(random: Random, history: list[dict]) -> list[dict]:
    snapshots = snapshots_from_staging(history)
    system_ids = sorted({row["system_id"] for row in history})
    poll_ids = iter(random.sample(range(10_000), 4 * len(snapshots)))
    polls = []
    for rows in snapshots:
        system_id = rows[0]["system_id"]
        published_at = rows[0]["system_update_time"]
        layout = "nested" if system_id == "equator" else "standard"
        if random.random() < 0.1:
            rows = rows + random.choice(snapshots)
        for _ in range(random.randint(1, 4)):
            metadata = {
                "feed_id": system_ids.index(system_id),
                "config_name": random.choices(
                    (layout, "incomplete", "unknown"), (18, 1, 1)
                )[0],
                "fetched_at": published_at
                + timedelta(minutes=random.choice((0, 1e-6, 30, 120))),
            }
            polls.append(
                make_poll(next(poll_ids), _payload(random, rows, layout), **metadata)
            )
    return polls


def _payload(random: Random, rows: list[dict], layout: str) -> str | None:
    envelope = make_feed_document(rows, ttl=random.choice((900, 1800)))
    bikes = envelope["data"]["bikes"]
    if layout == "nested":
        for item in bikes:
            item["place"] = {"gps": {"lat": item.pop("lat"), "lng": item.pop("lon")}}
            item["id"] = item.pop("bike_id")
    if random.random() < 0.45:
        _corrupt_envelope(random, envelope)
    text = json.dumps(
        envelope, ensure_ascii=random.random() < 0.5, indent=random.choice((None, 1))
    )
    if random.random() < 0.08:
        single_quoted = text.replace('"', "'")
        malformed_payloads = (
            None,
            "",
            "<html>",
            text[:-1],
            f"{text} x",
            f"[{text}]",
            text * 2,
            single_quoted,
        )
        return random.choice(malformed_payloads)
    return text


def _corrupt_envelope(random: Random, envelope: dict) -> None:
    bikes = envelope["data"]["bikes"]
    item = random.choice(bikes)
    target = random.choice(
        (envelope, envelope["data"], item["rental_uris"], item, item, item)
    )
    field = random.choice(list(target))
    edge_case_value = random.choice(
        random.choice(
            (_EDGE_CASE_JSON, _EDGE_CASE_JSON, _EDGE_CASE_NUMBERS, _EDGE_CASE_STRINGS)
        )
    )
    match random.choice(("drop", "add", "quote", "change", "change", "change", "list")):
        case "drop":
            del target[field]
        case "add":
            target[random.choice((field.upper(), "colour", "rental_uris.ios"))] = (
                edge_case_value
            )
        case "quote":
            target[field] = json.dumps(target[field])
        case "change":
            target[field] = edge_case_value
        case "list":
            bikes[:] = random.choice(([], [*bikes, item], [*bikes, edge_case_value]))


def _generate_load_rows(random: Random, history: list[dict]) -> list[dict]:
    rows = []
    for load_id, snapshot in enumerate(
        random.choices(snapshots_from_staging(history), k=120)
    ):
        received_at = snapshot[0]["system_update_time"] + timedelta(
            hours=random.randint(0, 3)
        )
        batch = [
            make_load_row(load_id, row, received_at=received_at) for row in snapshot[:8]
        ]
        if random.random() < 0.15:
            batch.append(dict(batch[0]))
        if random.random() < 0.5:
            edge_case_values = random.choice(
                ((None,), _EDGE_CASE_NUMBERS, _EDGE_CASE_STRINGS, _EDGE_CASE_TIMESTAMPS)
            )
            batch[-1][random.choice(STAGING.columns)] = random.choice(edge_case_values)
        rows += batch[random.choice((0, 0, 2)) :]
    return rows


def _generate_requests(random: Random, generate_params) -> list[dict]:
    request_ids = iter(random.sample(range(10_000), 400))
    requests = []
    for _ in range(80):
        params = generate_params(random)
        requested_at = at_minute(random.choice((0, 0, *range(0, 1500, 15))))
        if random.random() < 0.3:
            edge_case_value = random.choice(
                (None, *_EDGE_CASE_NUMBERS, *_EDGE_CASE_STRINGS)
            )
            params[random.choice(list(params))] = edge_case_value
        for _ in range(random.randint(1, 5)):
            request = {
                "request_id": next(request_ids),
                "requested_at": requested_at,
            } | params
            requests += [request] * random.choice((1, 1, 2))
            requested_at += timedelta(seconds=random.choice((0, 5, 30, 30.000001)))
    return requests


def _generate_search_params(random: Random) -> dict:
    position = _generate_position(random, random.choice([*_SYSTEM_AREAS]))
    lat, lon = (degrees + random.gauss(0, 1e-3) for degrees in position)
    edge_case_points = [(lon, lat), (180 - lat, lon + 180), (lat, lon - 720)]
    lat, lon = random.choice([(lat, lon)] * 6 + edge_case_points)
    return {
        "lat": str(lat),
        "lon": str(lon),
        "free_since": random.choice(
            ("1440", "1440", "60", "90.5", "1e4", "1e300", "0", "-30")
        ),
        "max_distance": random.choice(
            ("40", "300", "1000", "5000", "2147483647", "0", "-1", None)
        ),
    }


def _generate_stats_params(random: Random) -> dict:
    return {
        "hour_window": random.choice(
            ("24", "0.5", "168", "1e300", "-1e300", "0", "-2", None)
        ),
        "system_id": random.choice((None, None, "unknown", *_SYSTEM_AREAS)),
        "bike_id": random.choice((None, None, None, "", "c", "bc", "unknown")),
    }
