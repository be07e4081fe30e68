"""Test the staging load and merge jobs against a reference that applies snapshots sequentially."""

from collections import defaultdict

import pytest

from spokewise.model import BIKES, LOAD_ROWS, STAGING, TRIPS
from spokewise.plans import staging, streams
from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.tables import MIDNIGHT


@pytest.fixture(scope="session")
def snapshots(data):
    return by_hand.snapshots_from_staging(data.rows(STAGING))


@pytest.fixture(scope="session")
def state(data, snapshots):
    return by_hand.merged(snapshots, data.rows(BIKES), data.rows(TRIPS))


@pytest.fixture(scope="session")
def loaded(data):
    return by_hand.accepted_load_rows(data.rows(LOAD_ROWS), data.rows(STAGING))


def test_merged_bikes(spark, data, state):
    assert_same_rows(staging.merge_snapshots_bikes(spark, data.path), state[0])


def test_merged_trips(spark, data, state):
    assert_same_rows(staging.merge_snapshots_trips(spark, data.path), state[1])


def test_backfilled_trips(spark, data, snapshots):
    assert_same_rows(
        staging.backfill_trips(spark, data.path), by_hand.merged(snapshots, [], [])[1]
    )


def test_backfilled_trips_without_dropouts(spark, data):
    complete_snapshots = []
    for rows in by_hand.group_rows(data.rows(STAGING), "system_id").values():
        system_snapshots = by_hand.snapshots_from_staging(rows)
        for index, snapshot in enumerate(system_snapshots):
            windows = system_snapshots[:index][-3:], system_snapshots[index + 1 :][:3]
            if not all(
                any(len(other) > 2 * len(snapshot) for other in window)
                for window in windows
            ):
                complete_snapshots.append(snapshot)
    _, trips = by_hand.merged(complete_snapshots, [], [])
    assert_same_rows(staging.backfill_trips_without_dropouts(spark, data.path), trips)


def test_stream_free_bikes_near(spark, data, state):
    expected = by_hand.find_nearby_bikes(state[0], since=MIDNIGHT)
    assert_same_rows(streams.stream_free_bikes_near(spark, data.path), expected)


def test_stream_bike_statistics(spark, data, state):
    expected = by_hand.bike_totals(state[1], since=MIDNIGHT)
    assert_same_rows(streams.stream_bike_statistics(spark, data.path), expected)


def test_bulk_load(spark, data, loaded):
    assert_same_rows(staging.staging_bulk_load(spark, data.path), loaded)


def test_recovery_merges_staged_and_pending_rows(spark, data, loaded):
    snapshots = by_hand.snapshots_from_staging(data.rows(STAGING) + loaded)
    bikes, _ = by_hand.merged(snapshots, data.rows(BIKES), [])
    assert_same_rows(staging.recover_after_stop(spark, data.path), bikes)


def test_column_violations(spark, data):
    invalid_values = defaultdict(list)
    for row in data.rows(LOAD_ROWS):
        for column in STAGING.required:
            if by_hand.cast_value(row[column], STAGING.types[column]) is None:
                violation = "null" if row[column] is None else "type"
                invalid_values[row["load_id"], column, violation].append(row[column])
    expected = [
        {
            "load_id": load_id,
            "column_name": column,
            "violation": violation,
            "row_count": len(values),
            "example_value": min(values) if violation == "type" else None,
        }
        for (load_id, column, violation), values in invalid_values.items()
    ]
    assert_same_rows(staging.load_column_violations(spark, data.path), expected)
