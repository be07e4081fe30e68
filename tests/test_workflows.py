"""Tests for the state that jobs persist, including repeated, incremental and interrupted runs."""

from collections import Counter

import pytest

from spokewise.model import (
    BIKES,
    FEED_POLLS,
    LOAD_ROWS,
    STAGING,
    TRIPS,
    WATCHER_CONFIGS,
)
from spokewise.operators.integrity import IntegrityError
from spokewise.plans import staging as staging_jobs
from spokewise.sources.files import Files
from spokewise.workflows import feeds, loads, state
from tests.support import by_hand
from tests.support.awkward import config
from tests.support.compare import assert_same_rows
from tests.support.stores import assert_state, make_poll_from_rows
from tests.support.tables import (
    DataFolder,
    at_minute,
    make_bike,
    make_df,
    listing,
    make_load_row,
    make_poll,
    make_trip,
)


def inject_failure_before_commit(patch, version_number):
    original_publish = Files.publish_text

    def publish_or_fail(fs, path, text):
        if path.endswith(f"{version_number:08d}.json"):
            raise InterruptedError
        original_publish(fs, path, text)

    patch.setattr(Files, "publish_text", publish_or_fail)


def test_ingest_polls_end_to_end(spark, store):
    new_position = {"lat": 48.765625}
    polls = [
        make_poll_from_rows(1, listing(10, "A"), listing(10, "B")),
        make_poll_from_rows(2, listing(20, "A")),
        make_poll_from_rows(3, listing(20, "Z")),
        make_poll_from_rows(4, listing(30, "B", **new_position), listing(30, "C")),
        make_poll_from_rows(5, listing(15, "Z")),
        make_poll(6, "<html>A gateway error, made up for this test.</html>"),
        make_poll_from_rows(
            7, listing(40, "A", **new_position), listing(40, "B", **new_position)
        ),
    ]
    with store.change() as txn:
        feeds.ingest_polls(txn, make_df(spark, FEED_POLLS, polls))
    assert_state(
        store,
        bikes=[
            make_bike(
                "A",
                **new_position,
                last_reported=at_minute(40),
                free_state_start=at_minute(40),
            ),
            make_bike(
                "B",
                **new_position,
                last_reported=at_minute(40),
                free_state_start=at_minute(30),
            ),
            make_bike(
                "C", last_reported=at_minute(30), is_free=False, free_state_start=None
            ),
        ],
        trips=[
            make_trip("B", 10, 30),
            make_trip("A", 20, 40),
            make_trip("C", 30, None),
        ],
    )
    version = store.current()
    skipped = version.read(feeds.POLL_LOG).filter("decision != 'accepted'").collect()
    assert {row.poll_id: row.decision for row in skipped} == {
        3: "repeat",
        5: "older",
        6: "invalid",
    }
    assert_same_rows(
        version.read(feeds.QUARANTINED_POLLS), [polls[5] | {"verdict": "unreadable"}]
    )
    assert_same_rows(
        version.read(feeds.FEED_WATERMARKS),
        [{"feed_id": 1, "system_update_time": at_minute(40)}],
    )
    assert version.read(STAGING).isEmpty()


def test_each_configured_step_receives_its_snapshots_after_load(spark, store):
    configs = [
        config("noted", target_table="bikes", sql_function="note"),
        config("merged", sql_function=feeds.MERGE_STEP),
        config("kept", sql_function=""),
    ]
    polls = [
        make_poll_from_rows(
            poll_id, listing(10 * poll_id, "A", system_id=name), config_name=name
        )
        for poll_id, name in enumerate(("noted", "merged", "kept", "noted"))
    ]
    recorded_snapshots = []

    def record_snapshots(txn, pending_loads):
        (load,) = pending_loads
        assert txn.read(load.route.table).count() == 2
        recorded_snapshots.extend(map(tuple, load.snapshot_times.collect()))

    with store.change() as txn:
        inputs = make_df(spark, FEED_POLLS, polls), make_df(
            spark, WATCHER_CONFIGS, configs
        )
        feeds.ingest_by_config(
            txn, *inputs, {**feeds.BUILT_IN_STEPS, "note": record_snapshots}
        )
    assert sorted(recorded_snapshots) == [(0, at_minute(0)), (3, at_minute(30))]
    assert [row.system_id for row in store.current().read(BIKES).collect()] == [
        "merged"
    ]
    assert [row.system_id for row in store.current().read(STAGING).collect()] == [
        "kept"
    ]


def test_invalid_loads_are_fully_quarantined_once_with_reason(spark, store):
    by_reason = {
        None: [make_load_row(5, listing(10, "A")), make_load_row(5, listing(10, "B"))],
        "null_value": [
            make_load_row(1, listing(10, "A")),
            make_load_row(1, listing(10, "B"), lat=None),
        ],
        "bad_value": [make_load_row(2, listing(10, "A"), current_range_meters="12.5")],
        "repeated_key": [make_load_row(3, listing(10, "A"))] * 2,
        "already_staged": [
            make_load_row(4, listing(0, "A")),
            make_load_row(4, listing(20, "A")),
        ],
        "in_earlier_load": [
            make_load_row(6, listing(20, "A")),
            make_load_row(7, listing(10, "B")),
        ],
    }
    with store.change() as txn:
        txn.append(STAGING, make_df(spark, STAGING, [listing(0, "A")]))
    for _ in range(2):
        loads.bulk_load(
            store,
            make_df(
                spark, LOAD_ROWS, [r for group in by_reason.values() for r in group]
            ),
        )
    staged = [listing(0, "A"), listing(10, "A"), listing(10, "B")]
    assert_same_rows(store.current().read(STAGING), staged)
    quarantined = store.current().read(loads.QUARANTINED_LOADS).drop("station_id")
    expected = [
        row | {"reason": reason}
        for reason in by_reason
        if reason
        for row in by_reason[reason]
    ]
    assert_same_rows(quarantined, expected)


def test_incremental_merges_match_single_run(spark, awkward, tmp_path, store):
    rows = awkward.rows(STAGING)
    initial_state = {"bikes": awkward.rows(BIKES), "trips": awkward.rows(TRIPS)}
    for run, quarter in enumerate((0, 1, 2, 3, 3)):
        batch = [row for row in rows if row["system_update_time"].hour // 6 == quarter]
        data = DataFolder.create(
            tmp_path / f"run-{run}", current_free_bikes=batch, **initial_state
        )
        staging_jobs.merge_snapshots_trips(spark, data.path, store.root)
    snapshots = by_hand.snapshots_from_staging(rows)
    assert_state(
        store, *by_hand.merged(snapshots, awkward.rows(BIKES), awkward.rows(TRIPS))
    )
    assert_same_rows(store.current().read(state.LATE_ROWS), batch)
    assert store.current().read(STAGING).isEmpty()


def test_trip_merge_is_rejected_after_bikes_only_merge(spark, awkward, store):
    staging_jobs.merge_snapshots_bikes(spark, awkward.path, store.root)
    with pytest.raises(ValueError, match="without trips"):
        staging_jobs.merge_snapshots_trips(spark, awkward.path, store.root)


def test_backfill_replaces_existing_trips(spark, tmp_path, store):
    history = [listing(0, "A"), listing(0, "B"), listing(10, "B")]
    data = DataFolder.create(
        tmp_path / "in", current_free_bikes=history, trips=[make_trip("C", -9, -5)]
    )
    assert staging_jobs.merge_snapshots_trips(spark, data.path, store.root).count() == 2
    rebuilt = staging_jobs.backfill_trips(spark, data.path, store.root)
    assert_same_rows(rebuilt, [make_trip("A", 0, None)])


def test_recovery_resumes_after_second_failure_between_load_and_merge(
    spark, awkward, store
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_commit(patch, 3)
        staging_jobs.recover_after_stop(spark, awkward.path, store.root)
    staged = awkward.rows(STAGING)
    staged += by_hand.accepted_load_rows(awkward.rows(LOAD_ROWS), staged)
    assert store.current().read(STAGING).count() == len(staged)
    assert_state(store, awkward.rows(BIKES), awkward.rows(TRIPS))

    snapshots = by_hand.snapshots_from_staging(staged)
    for _ in range(2):
        staging_jobs.recover_after_stop(spark, awkward.path, store.root)
        assert_state(
            store, *by_hand.merged(snapshots, awkward.rows(BIKES), awkward.rows(TRIPS))
        )
        assert store.current().read(STAGING).isEmpty()


@pytest.mark.parametrize(
    "broken",
    [
        {"bikes": [make_bike("B", vehicle_type_id=None)]},
        {
            "trips": [
                make_trip("B", -90, -80),
                make_trip("B", -90, -70),
                make_trip("B", -20, -10),
            ]
        },
    ],
)
def test_merge_is_not_committed_on_constraint_violation(spark, tmp_path, store, broken):
    data = DataFolder.create(
        tmp_path / "input", current_free_bikes=[listing(0, "A")], **broken
    )
    with pytest.raises(IntegrityError, match=next(iter(broken))):
        staging_jobs.merge_snapshots_trips(spark, data.path, store.root)
    assert_state(store, data.rows(BIKES), data.rows(TRIPS))
    assert store.current().read(STAGING).count() == 1


def test_purge_preserves_pending_rows_even_if_interrupted(spark, awkward, store):
    rows = awkward.rows(STAGING)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_commit(patch, 2)
        staging_jobs.staging_purge(spark, awkward.path, store.root)
    assert_same_rows(store.current().read(STAGING), rows)

    report = staging_jobs.staging_purge(spark, awkward.path, store.root).collect()
    pending = [row for row in rows if row["system_update_time"] > at_minute(12 * 60)]
    assert_same_rows(store.current().read(STAGING), pending)
    counts_by_system = {
        row.system_id: row.purged_rows + row.pending_rows for row in report
    }
    assert counts_by_system == Counter(
        row["system_id"] for row in awkward.rows(STAGING)
    )
