"""Tests for the tables and JSON files that jobs write as side outputs."""

import json
from pathlib import Path

import pytest

from spokewise.model import STAGING, TRIPS
from spokewise.operators import archive
from spokewise.operators.integrity import IntegrityError
from spokewise.operators.requests import Search
from spokewise.plans import history, searches, trips, usage
from tests.support.by_hand import get_key
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.stores import read_stored_table
from tests.support.tables import DataFolder, at_minute, make_bike, make_trip


def read_json_lines(folder: Path, pattern: str = "*/*/*.json"):
    paths = sorted(folder.glob(pattern))
    return [
        json.loads(line) for path in paths for line in path.read_bytes().splitlines()
    ]


def test_free_bikes_are_exported_nearest_first(spark, awkward, tmp_path, many_tasks):
    nearby_df = searches.free_bikes_near(spark, awkward.path, str(tmp_path))
    sorted_rows = collect_rows(nearby_df.orderBy("list_position"))
    assert len(list(tmp_path.glob("*/*/*.json"))) > 1
    assert [
        get_key(record, "bike_id", "distance") for record in read_json_lines(tmp_path)
    ] == [get_key(row, "bike_id", "distance") for row in sorted_rows]


def test_search_log_results_are_exported(spark, awkward, tmp_path):
    results_df = searches.answer_bike_searches(spark, awkward.path, str(tmp_path))
    columns = ("request_id", "list_position", "system_id", "bike_id", "distance")
    exported_df = spark.read.json(f"{tmp_path}/answers", recursiveFileLookup=True)
    assert_same_rows(
        exported_df.select(*columns), collect_rows(results_df.select(*columns))
    )


def test_search_accepts_custom_location_radius_and_time(spark, tmp_path):
    bikes = [
        make_bike("over the pole", lat=89.999, lon=-170.0),
        make_bike("past the pole", lat=90.001, lon=-170.0),
        make_bike("too far", lat=89.99, lon=10.0),
        make_bike(
            "free for too long", lat=89.999, lon=10.0, free_state_start=at_minute(-30)
        ),
        make_bike("flag unknown", lat=89.999, lon=10.0, is_disabled=None),
    ]
    data = DataFolder.create(tmp_path, bikes=bikes)
    search = Search(lat=89.999, lon=10, free_since=35, max_distance=300)
    actual = searches.free_bikes_near(
        spark, data.path, now=at_minute(5), search=search
    ).collect()
    assert [row.bike_id for row in actual] == ["past the pole", "over the pole"]


def test_search_rejects_nan():
    with pytest.raises(ValueError, match="finite"):
        Search(lat=float("nan"))


def test_report_is_exported_with_global_and_per_bike_sections(spark, tmp_path):
    trip_rows = [
        make_trip("A", -90, -60),
        make_trip("A", -50, -49.5),
        make_trip("B", -90, -91),
        make_trip("B", -121, -100),
    ]
    data = DataFolder.create(tmp_path / "input", trips=trip_rows)
    usage.bike_statistics_report(spark, data.path, str(tmp_path), hour_window=2)
    columns = ("bike_id", "total_time", "total_trip_count")
    global_stats, per_bike_stats = (
        [
            get_key(record, *columns)
            for record in read_json_lines(tmp_path, f"*/*/section={section}/*.json")
        ]
        for section in ("global", "by_bikes")
    )
    assert global_stats == [(None, "0:29:30", 3)]
    assert per_bike_stats == [("A", "0:30:30", 2), ("B", "-1 day, 23:59:00", 1)]
    single_bike_df = usage.bike_statistics_report(
        spark, data.path, system_id="s", bike_id="B"
    )
    assert [row.total_time for row in single_bike_df.collect()] == ["0:20:00"] * 2


def test_every_trip_is_either_clean_or_quarantined(spark, awkward, store):
    verdicts_df = trips.trip_quality_split(spark, awkward.path, store.root)
    clean_df, quarantined_df = map(
        store.current().read, (trips.CLEAN_TRIPS, trips.QUARANTINED_TRIPS)
    )
    assert_same_rows(
        clean_df.union(quarantined_df.drop("verdict")), awkward.rows(TRIPS)
    )
    assert_same_rows(
        quarantined_df.select(*verdicts_df.columns),
        collect_rows(verdicts_df.filter("verdict != 'ok'")),
    )


def test_daily_usage_overwrites_only_dates_in_current_run(spark, tmp_path, store):
    runs = [make_trip("A", -2000, -1990), make_trip("A", -90, -60)], [
        make_trip("A", -90, -60),
        make_trip("B", -9, -6),
    ]
    for run_index, trip_rows in enumerate(runs):
        data = DataFolder.create(tmp_path / f"input-{run_index}", trips=trip_rows)
        usage.usage_rollup(spark, data.path, store.root)
    daily_rows = read_stored_table(store, "daily_usage").collect()
    assert sorted((row.trip_date.day, row.trip_count) for row in daily_rows) == [
        (1, 2),
        (31, 1),
    ]


def test_snapshot_history_can_be_restored_from_archive(spark, awkward, store):
    intervals_df = history.snapshot_archive(spark, awkward.path, store.root)
    interval_end_keys = {
        get_key(row, "last_seen", "system_id", "bike_id")
        for row in collect_rows(intervals_df)
    }
    expected = [
        (
            row
            if get_key(row, *STAGING.key) in interval_end_keys
            else row | {"last_reported": None}
        )
        for row in awkward.rows(STAGING)
    ]
    assert len(interval_end_keys) < len(expected)
    assert_same_rows(
        archive.restored_rows(intervals_df, read_stored_table(store, "snapshot_times")),
        expected,
    )


def test_incomplete_archive_is_not_committed(spark, awkward, store, monkeypatch):
    original_fn = archive.unchanged_stretches
    monkeypatch.setattr(
        archive, "unchanged_stretches", lambda df: original_fn(df).limit(5)
    )
    with pytest.raises(IntegrityError):
        history.snapshot_archive(spark, awkward.path, store.root)
    assert store.current().number == 0
