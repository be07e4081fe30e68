"""Tests for stores shared by multiple jobs or reused across daily runs."""

import gzip
import json
from pathlib import Path

import pytest

from spokewise.model import BIKES, FEED_POLLS, STAGING, TRIPS, WATCHER_CONFIGS
from spokewise.plans import fleet, history, prices, staging
from spokewise.workflows import feeds, state
from spokewise.workflows.prices import QUARANTINED_PRICE_POLLS
from tests.support import by_hand
from tests.support.awkward import config
from tests.support.awkward_records import make_price_poll, make_archive_interval
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.stores import assert_state, make_poll_from_rows, read_stored_table
from tests.support.tables import (
    DataFolder,
    at_minute,
    make_df,
    listing,
    make_poll,
    make_trip,
)

FLAT_RATE_PLAN = {"plan_id": "standard", "currency": "EUR", "price": 1}


def filter_by_hours(rows, *hour_ranges):
    return [
        row
        for row in rows
        if any(row["system_update_time"].hour in r for r in hour_ranges)
    ]


def test_merge_rejects_store_initialized_without_existing_bikes(spark, awkward, store):
    with store.change() as txn:
        feeds.ingest_polls(
            txn, make_df(spark, FEED_POLLS, [make_poll_from_rows(1, listing(10, "A"))])
        )
    with pytest.raises(ValueError, match="began without the bikes"):
        staging.merge_snapshots_trips(spark, awkward.path, store.root)


def test_skipped_step_catches_up_on_all_routes_in_arrival_order(spark, store):
    configs = [
        config("standard", sql_function=feeds.MERGE_STEP),
        config(
            "other",
            target_table="more",
            sql_function=feeds.MERGE_STEP,
            list_path="data.vehicles",
        ),
    ]
    other_poll = make_poll_from_rows(2, listing(20, "B"), config_name="other")
    other_poll["payload"] = other_poll["payload"].replace('"bikes"', '"vehicles"')
    last_snapshot = listing(30, "A", lat=48.765625), listing(30, "B")
    polls = [
        make_poll_from_rows(1, listing(10, "A"), listing(10, "B")),
        other_poll,
        make_poll_from_rows(3, *last_snapshot),
    ]
    inputs = make_df(spark, FEED_POLLS, polls), make_df(spark, WATCHER_CONFIGS, configs)
    for steps, expected_trips in [
        ({}, []),
        (feeds.BUILT_IN_STEPS, [make_trip("A", 10, 30)]),
    ]:
        with store.change() as txn:
            feeds.ingest_by_config(txn, *inputs, steps)
        assert_same_rows(state.read_trips(store.current()), expected_trips)


def test_late_snapshots_produce_same_tables_as_single_run(
    spark, awkward, tmp_path, store
):
    rows = awkward.rows(STAGING)
    initial_state = {"bikes": awkward.rows(BIKES), "trips": awkward.rows(TRIPS)}
    system_rows = [row for row in rows if row["system_id"] == rows[0]["system_id"]]
    very_late = filter_by_hours(system_rows, range(2, 7))
    late = filter_by_hours(rows, range(14, 18))
    on_time = [row for row in rows if row not in very_late and row not in late]
    on_time_batches = filter_by_hours(on_time, range(12)), filter_by_hours(
        on_time, range(12, 24)
    )
    for run, batch in enumerate([*on_time_batches, late, very_late]):
        data = DataFolder.create(
            tmp_path / f"run-{run}", current_free_bikes=batch, **initial_state
        )
        staging.recover_after_stop(spark, data.path, store.root)
    assert very_late and late
    assert_state(
        store,
        *by_hand.merged(by_hand.snapshots_from_staging(rows), *initial_state.values()),
    )
    assert store.current().read(state.LATE_ROWS).isEmpty()


def test_held_back_snapshots_stay_staged_until_later_run(spark, awkward, store):
    rows = awkward.rows(STAGING)
    initial_state = (awkward.rows(BIKES), awkward.rows(TRIPS))
    ready = [row for row in rows if row["system_update_time"] <= at_minute(21 * 60)]
    held = [row for row in rows if row["system_update_time"] > at_minute(21 * 60)]
    tables = (
        ready,
        held,
        *by_hand.merged(by_hand.snapshots_from_staging(ready), *initial_state),
    )

    def summarize_system(system_id):
        ready, held, bikes, trips = (
            [r for r in table if r["system_id"] == system_id] for table in tables
        )
        merged_times, held_times = (
            {r["system_update_time"] for r in table} for table in (ready, held)
        )
        durations = [
            (t["end_time"] - t["start_time"]).total_seconds()
            for t in trips
            if t["end_time"]
        ]
        return {
            "system_id": system_id,
            "merged_until": max(merged_times, default=None),
            "merged_snapshots": len(merged_times),
            "held_snapshots": len(held_times),
            "held_rows": len(held),
            "bike_count": len(bikes),
            "free_bikes": sum(bike["is_free"] for bike in bikes),
            "trip_count": len(trips),
            "open_trips": len(trips) - len(durations),
            "closed_seconds": sum(durations, 0.0),
        }

    expected = list(
        map(summarize_system, {row["system_id"] for table in tables for row in table})
    )
    for _ in range(2):
        assert_same_rows(
            staging.merge_with_holdback(spark, awkward.path, store.root), expected
        )
    assert store.current().number == 2
    assert_same_rows(store.current().read(STAGING), held)
    staging.merge_with_holdback(spark, awkward.path, store.root, until=at_minute(10**6))
    reloaded_state = awkward.rows(BIKES), awkward.rows(TRIPS)
    assert_state(
        store, *by_hand.merged(by_hand.snapshots_from_staging(rows), *reloaded_state)
    )


@pytest.mark.parametrize(
    "job",
    [history.snapshot_archive, history.pricing_plan_history, fleet.approx_active_bikes],
)
def test_daily_repeated_and_late_runs_match_single_run(
    spark, awkward, tmp_path, store, job
):
    def run_job(name, batch, store_root=None):
        data = DataFolder.create(tmp_path / name, current_free_bikes=batch)
        return job(spark, data.path, store_root)

    day = at_minute(24 * 60) - at_minute(0)
    first = filter_by_hours(awkward.rows(STAGING), range(9), range(11, 24))
    second = [
        row | {"system_update_time": row["system_update_time"] + 2 * day}
        for row in first
    ]
    late = filter_by_hours(awkward.rows(STAGING), range(9, 11))
    run_job("first", first, store.root)
    run_job("second", second, store.root)
    assert_same_rows(
        run_job("again", second, store.root),
        collect_rows(run_job("both", first + second)),
    )
    # The archive cannot recover last_reported where a late snapshot splits an interval.
    actual = run_job("late", late, store.root)
    expected = run_job("all", first + second + late)
    assert_same_rows(
        actual.drop("last_reported"), collect_rows(expected.drop("last_reported"))
    )


def test_restore_reports_invalid_intervals_without_duplicating_rows(
    spark, tmp_path, store
):
    invalid_intervals = [
        make_archive_interval("A", 0, 20, 3),
        make_archive_interval("A", 10, 10, 1),
        make_archive_interval("B", 5, 20, 3),
    ]
    times = [
        {"system_id": "s", "system_update_time": at_minute(minutes)}
        for minutes in (0, 10, 20)
    ]
    valid_intervals = [make_archive_interval("C", 0, 0, 1)] * 2
    data = DataFolder.create(
        tmp_path / "in",
        archive_stretches=invalid_intervals + valid_intervals,
        archive_times=times,
    )
    assert [
        history.snapshot_restore(spark, data.path, store.root).count() for _ in "12"
    ] == [6, 6]
    faults = read_stored_table(store, "archive_faults").select(
        "bike_id", "covered_count", "is_overlapping"
    )
    assert sorted(faults.collect()) == [("A", 1, True), ("A", 3, True), ("B", 2, False)]


def test_public_ids_rotate_per_free_period_and_persist_across_runs(
    spark, awkward, tmp_path, store
):
    rows = awkward.rows(STAGING)
    morning = DataFolder.create(
        tmp_path / "in", current_free_bikes=filter_by_hours(rows, range(12))
    )
    morning_mapping = collect_rows(
        history.publish_rotated_feed(spark, morning.path, store.root)
    )
    public_dir = tmp_path / "public"
    id_mapping = collect_rows(
        history.publish_rotated_feed(spark, awkward.path, store.root, str(public_dir))
    )
    assert len(id_mapping) == len(rows) and all(
        row in id_mapping for row in morning_mapping
    )

    by_id = by_hand.group_rows(
        id_mapping, "public_id", "system_id", "bike_id", "id_since"
    )
    free_periods = history.free_spells(spark, awkward.path)
    expected = free_periods.select(
        "system_id", "bike_id", "first_seen", "snapshot_count"
    ).collect()
    assert sorted((*key[1:], len(group)) for key, group in by_id.items()) == sorted(
        expected
    )
    assert len({key[0] for key in by_id} - {row["bike_id"] for row in rows}) == len(
        by_id
    )

    lines = [
        line
        for path in Path(public_dir).glob("*/*/part*")
        for line in gzip.open(path, "rt", encoding="utf-8")
    ]
    documents = [by_hand.standard_rows(make_poll(1, line)) for line in lines]
    actual_keys = [
        (row["system_update_time"], row["bike_id"]) for doc in documents for row in doc
    ]
    expected_keys = [
        (row["system_update_time"].replace(microsecond=0), row["public_id"])
        for row in id_mapping
    ]
    assert sorted(actual_keys) == sorted(expected_keys)
    for doc in documents:
        assert [row["bike_id"] for row in doc] == sorted(row["bike_id"] for row in doc)
        assert all(
            row["rental_uri_ios"].endswith(f"/ios/{row['bike_id']}") for row in doc
        )


def test_revenue_accumulates_daily_without_double_counting_trips(
    spark, tmp_path, store
):
    polls = [make_price_poll(1, -9000, [FLAT_RATE_PLAN]), make_price_poll(2, -8000, [])]
    later_poll = make_price_poll(
        3, 0, [FLAT_RATE_PLAN | {"currency": "CHF", "price": 5}]
    )
    daily_inputs = [
        (
            polls,
            [
                make_trip("A", -5000, -4990),
                make_trip("A", -50, -40),
                make_trip("B", -30, -20),
            ],
        ),
        ([*polls, later_poll], [make_trip("A", -50, -40), make_trip("A", 0, 10)]),
    ]
    for day, (daily_polls, trips) in enumerate(daily_inputs):
        data = DataFolder.create(
            tmp_path / f"day-{day}", plan_polls=daily_polls, trips=trips
        )
        prices.trip_revenue(spark, data.path, store.root)
    assert sorted(read_stored_table(store, "system_revenue").collect()) == [
        ("s", "CHF", 1, 5),
        ("s", "EUR", 3, 3),
    ]
    assert read_stored_table(store, "bike_revenue").count() == 3
    assert_same_rows(
        store.current().read(QUARANTINED_PRICE_POLLS), [polls[1] | {"verdict": "empty"}]
    )
