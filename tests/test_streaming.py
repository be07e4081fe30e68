"""Tests that streaming results do not depend on micro-batch boundaries or restarts."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from spokewise.model import (
    BIKE_SEARCHES,
    BIKES,
    FEED_POLLS,
    LOAD_ROWS,
    PLAN_POLLS,
    STAGING,
    TRIPS,
)
from spokewise.plans import streams
from spokewise.sources.files import Files
from spokewise.sources.tables import stream_table
from spokewise.streaming import aggregates, sessions, snapshots
from spokewise.streaming.runner import StreamTarget
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import at_minute, listing, make_trip, write_parquet

# (job, source table, column the input must arrive ordered by, or None if any order is allowed)
STREAMS = [
    (streams.feed_watch_stream, FEED_POLLS, "fetched_at"),
    (streams.price_watch_stream, PLAN_POLLS, "fetched_at"),
    (streams.stream_free_bikes_near, STAGING, "system_update_time"),
    (streams.stream_bike_statistics, STAGING, "system_update_time"),
    (streams.stream_closed_trips, STAGING, "system_update_time"),
    (streams.stream_overdue_alerts, STAGING, "system_update_time"),
    (streams.stream_low_range_alerts, STAGING, "system_update_time"),
    (streams.stream_load_gate, LOAD_ROWS, "received_at"),
    (streams.stream_hourly_availability, STAGING, None),
    (streams.stream_usage_windows, TRIPS, None),
    (streams.stream_search_sessions, BIKE_SEARCHES, None),
]


def split_into_three_batches(rows, time_col):
    rng = Random(1)
    batch_ids = [
        (
            sum(row[time_col] >= at_minute(60 * hour) for hour in (8, 16))
            if time_col
            else rng.randrange(3)
        )
        for row in rows
    ]
    return [
        [row for row, batch_id in zip(rows, batch_ids) if batch_id == i]
        for i in range(3)
    ]


def write_input_batch(data_dir: Path, table, batch_id, rows):
    write_parquet(
        data_dir / f"{table.name}.parquet" / f"{batch_id}.parquet", table, rows
    )


def inject_failure_at_commit(patch, *, after: bool):
    original_publish = Files.publish_text

    def failing_publish(fs, path, text):
        if after:
            original_publish(fs, path, text)
        raise InterruptedError

    patch.setattr(Files, "publish_text", failing_publish)


@pytest.mark.parametrize(
    ("job", "table", "time"), STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_results_are_unaffected_by_batching_restarts_and_replays(
    spark, awkward, tmp_path, store, job, table, time
):
    data_dir = tmp_path / "input"
    for state_table in (BIKES, TRIPS):
        if state_table is not table:
            write_input_batch(data_dir, state_table, 0, awkward.rows(state_table))
    first, second, third = split_into_three_batches(awkward.rows(table), time)

    write_input_batch(data_dir, table, 1, first)
    job(spark, str(data_dir), store.root)
    write_input_batch(data_dir, table, 2, second)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_at_commit(patch, after=True)
        job(spark, str(data_dir), store.root)
    write_input_batch(data_dir, table, 3, third)

    assert_same_rows(
        job(spark, str(data_dir), store.root), collect_rows(job(spark, awkward.path))
    )
    assert list(store.current().stream_batches.values()) == [2]


def test_uncommitted_batch_is_invisible_and_reprocessed_on_restart(
    spark, tmp_path, store
):
    data_dir = tmp_path / "input"
    write_input_batch(data_dir, STAGING, 1, [listing(0, "A", current_range_meters=900)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_at_commit(patch, after=False)
        streams.stream_low_range_alerts(spark, str(data_dir), store.root)
    assert store.current().read(snapshots.LOW_RANGE_ALERTS).isEmpty()
    assert (
        streams.stream_low_range_alerts(spark, str(data_dir), store.root).count() == 1
    )


def test_running_stream_publishes_after_each_batch_and_skips_late_rows(
    spark, tmp_path, store
):
    data_dir = tmp_path / "input"
    write_input_batch(data_dir, STAGING, 0, [])
    target = StreamTarget(
        store, str(tmp_path / "restart"), "0 seconds", commits_per_compaction=3
    )
    stream_df = stream_table(spark, str(data_dir), STAGING)
    query = snapshots.publish_bikes_nearby(stream_df, target, now=at_minute(60))
    try:
        for minutes, bike_ids, expected in (
            (10, "AB", "AB"),
            (30, "BC", "BC"),
            (20, "A", "BC"),
        ):
            tmp_file = tmp_path / f"{minutes}.parquet"
            write_parquet(
                tmp_file, STAGING, [listing(minutes, bike_id) for bike_id in bike_ids]
            )
            (data_dir / f"{STAGING.name}.parquet" / tmp_file.name).hardlink_to(tmp_file)
            query.processAllAvailable()
            nearby = store.current().read(snapshots.BIKES_NEARBY).collect()
            assert sorted(row.bike_id for row in nearby) == list(expected)
    finally:
        query.stop()


def test_compaction_drops_stale_aggregates(spark, tmp_path, store):
    data_dir = tmp_path / "input"
    target = StreamTarget(store, str(tmp_path / "restart"), commits_per_compaction=2)
    for batch_id, bike_id in enumerate("AB"):
        write_input_batch(data_dir, TRIPS, batch_id, [make_trip(bike_id, -30, -20)])
        trips = stream_table(spark, str(data_dir), TRIPS)
        aggregates.track_usage_windows(trips, target).awaitTermination()
    stored = store.current().read(aggregates.USAGE_WINDOWS).collect()
    assert [row.total_trip_count for row in stored] == [2] * 4


def test_late_request_merges_sessions_and_compaction_drops_superseded_rows(
    spark, tmp_path, store
):
    data_dir = tmp_path / "input"
    target = StreamTarget(store, str(tmp_path / "restart"), commits_per_compaction=2)
    for batch_id, request_ids in enumerate(([0, 2], [1, 2])):
        requests = [
            {"request_id": n, "requested_at": at_minute(n / 2)} for n in request_ids
        ]
        write_input_batch(data_dir, BIKE_SEARCHES, batch_id, requests)
        searches = stream_table(spark, str(data_dir), BIKE_SEARCHES)
        sessions.track_sessions(searches, target).awaitTermination()
    (session,) = sessions.read_sessions(store.current()).collect()
    assert (session.session_start, session.session_end, session.request_count) == (
        at_minute(0),
        at_minute(1),
        3,
    )
    assert spark.read.parquet(*store.current().all_parts()[0]).count() == 1
