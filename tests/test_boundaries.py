"""Boundary-condition tests for the jobs, with hand-computed expected results."""

import json

import pytest

from spokewise.plans.catalog import JOBS
from tests.support.awkward_records import make_price_poll
from tests.support.tables import DataFolder, at_minute, make_bike, listing, make_trip

MICROSECOND_IN_MINUTES = 1 / 60_000_000
MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job_name, columns, **tables):
        result_df = JOBS[job_name](spark, DataFolder.create(tmp_path, **tables).path)
        return sorted(map(tuple, result_df.select(*columns.split()).collect()), key=str)

    return run_job


def sort_rows(rows):
    return sorted(rows, key=str)


def test_trip_chain_allows_gap_of_at_most_900_seconds_after_latest_end(result):
    intervals = [
        (0, 100),
        (10, 20),
        (115, 120),
        (135 + MICROSECOND_IN_MINUTES, 140),
        (141, 140),
        (142, None),
    ]
    trips = [make_trip("A", *interval) for interval in intervals]
    actual = result("trip_chains", "chain_start chain_end trip_count", trips=trips)
    assert actual == sort_rows(
        [
            (at_minute(0), at_minute(120), 3),
            (at_minute(135 + MICROSECOND_IN_MINUTES), at_minute(140), 1),
        ]
    )


def test_adjacent_trips_are_not_concurrent_and_peak_resets_at_midnight(result):
    intervals = [
        (0, 10),
        (10, 20),
        (30, 30),
        (MINUTES_PER_DAY - 10, 3 * MINUTES_PER_DAY),
        (MINUTES_PER_DAY - 5, MINUTES_PER_DAY + 5),
        (5, None),
    ]
    trips = [make_trip("A", *interval) for interval in intervals]
    actual = result("peak_concurrent_trips", "peak_at peak_trips", trips=trips)
    assert actual == sort_rows(
        [
            (at_minute(MINUTES_PER_DAY - 5), 2),
            (at_minute(MINUTES_PER_DAY), 2),
            (at_minute(2 * MINUTES_PER_DAY), 1),
        ]
    )


def test_trailing_usage_counts_completed_trips_started_less_than_a_day_ago(result):
    trips = [
        make_trip("A", 0, 60),
        make_trip("A", MICROSECOND_IN_MINUTES, 60 + MICROSECOND_IN_MINUTES),
        make_trip("B", 0, None),
    ]
    actual = result(
        "trailing_usage_by_hour", "as_of total_trip_count bike_count", trips=trips
    )
    assert actual == sort_rows(
        [(at_minute(60 * hour), 1 + (1 < hour < 24), 1) for hour in range(1, 25)]
    )


def test_battery_swap_requires_10_km_gain_and_low_range_is_below_5_km(result):
    range_by_minute = {0: 5000, 10: 15_000, 20: 24_999, 30: 4999, 40: 0, 60: 10_000}
    rows = [
        listing(minutes, "A", current_range_meters=meters)
        for minutes, meters in range_by_minute.items()
    ]
    rows.append(listing(50, "B"))
    actual = result(
        "battery_swaps", "detected_at while_away low_since", current_free_bikes=rows
    )
    assert actual == sort_rows(
        [(at_minute(10), False, None), (at_minute(60), True, at_minute(30))]
    )


def test_overdue_alert_fires_once_when_absence_reaches_three_hours(result):
    rows = [
        listing(minutes, "stays")
        for minutes in (0, MICROSECOND_IN_MINUTES, 180, 190, 400)
    ]
    rows += [
        listing(0, "A"),
        listing(MICROSECOND_IN_MINUTES, "B"),
        listing(190, "B"),
        listing(0, "C", system_id="t"),
    ]
    actual = result(
        "stream_overdue_alerts", "bike_id last_seen alert_at", current_free_bikes=rows
    )
    assert actual == [
        ("A", at_minute(0), at_minute(180)),
        ("B", at_minute(190), at_minute(400)),
    ]


def test_station_location_is_centroid_of_bikes_with_gps_fix(result):
    positions = [(0, "A", 179.5), (0, "B", -179.5), (0, "C", 0), (10, "C", 0)]
    rows = [
        listing(minutes, bike_id, lat=0, lon=lon, station_id="x")
        for minutes, bike_id, lon in positions
    ]
    rows += [listing(10, "A"), listing(10, "B", lat=0, lon=0, station_id="X")]
    actual = result(
        "station_directory",
        "station_id lon max_bikes last_seen",
        current_free_bikes=rows,
    )
    assert actual == [("X", None, 1, at_minute(10)), ("x", 180, 3, at_minute(10))]


def test_station_flows_count_only_completed_absences(result):
    station_by_minute = {0: "x", 20: None, 30: "x", 60: None, 80: "y"}
    rows = [listing(minutes, "stays") for minutes in range(0, 100, 10)]
    rows += [
        listing(minutes, "A", station_id=station_id)
        for minutes, station_id in station_by_minute.items()
    ]
    columns = "from_station_id to_station_id move_count mean_away_seconds"
    actual = result("station_flows", columns, current_free_bikes=rows)
    assert actual == [("x", None, 2, 1500), (None, "y", 1, 1200)]


def test_pricing_interval_is_charged_only_when_duration_exceeds_its_start(result):
    segments = [
        {"start": 0, "interval": 10, "end": 20, "rate": 1},
        {"start": 30, "interval": 0, "rate": 50},
    ]
    plan = {
        "plan_id": "standard",
        "currency": "EUR",
        "price": 100,
        "per_min_pricing": segments,
    }
    end_by_bike = {
        "A": 10,
        "B": 10 + MICROSECOND_IN_MINUTES,
        "C": 30,
        "D": 30 + MICROSECOND_IN_MINUTES,
        "E": 0,
    }
    trips = [
        *(make_trip(bike_id, 0, end) for bike_id, end in end_by_bike.items()),
        make_trip("F", -MICROSECOND_IN_MINUTES, 5),
    ]
    actual = result(
        "trip_revenue",
        "bike_id fare",
        trips=trips,
        plan_polls=[make_price_poll(1, 0, [plan])],
    )
    assert dict(actual) == {
        "A": 101,
        "B": 102,
        "C": 102,
        "D": 152,
        "E": None,
        "F": None,
    }


def test_distant_bikes_get_separate_swap_tours(result):
    lat_by_bike = {"A": 48.75, "B": 48.76, "C": 54.6}
    bikes = [
        make_bike(bike_id, lat=lat, current_range_meters=100)
        for bike_id, lat in lat_by_bike.items()
    ]
    tours = dict(result("battery_swap_routes", "bike_id tour_number", bikes=bikes))
    assert tours["A"] == tours["B"] and {tours["A"], tours["C"]} == {1, 2}
