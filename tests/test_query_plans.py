"""Physical plan tests for the main queries: predicate pushdown, pruning and shuffles."""

import re

import pytest

from spokewise.model import BIKES, FEED_POLLS, STAGING, TRIPS
from spokewise.operators import (
    documents,
    history,
    merge,
    searches,
    statistics,
    trips,
    usage,
)
from spokewise.plans import searches as search_jobs
from spokewise.plans.staging import merge_snapshots_trips
from spokewise.sources.tables import empty_table, read_table
from spokewise.workflows.state import read_trips
from tests.support.tables import MIDNIGHT, DataFolder, at_minute, listing, make_trip


@pytest.fixture
def read(spark, awkward):
    return lambda table: read_table(spark, awkward.path, table)


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that captures a physical plan, with auto-broadcast off to simulate large inputs."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")

    def capture_plan(df):
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
        return plan

    return capture_plan


def get_shuffle_keys(plan):
    keys = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", columns) for columns in keys]


def get_plan_field(plan, field_name):
    return re.search(f"{field_name}: (.*)", plan)[1]


def test_search_pushes_down_location_and_time_filters_without_shuffle(read, plan_of):
    plan = plan_of(searches.free_bikes_near(read(BIKES), MIDNIGHT))
    assert "GreaterThanOrEqual(lat,44.2" in get_plan_field(plan, "PushedFilters")
    assert "GreaterThan(free_state_start,2025-06-01T00:00)" in get_plan_field(
        plan, "PushedFilters"
    )
    assert "rental_uri" not in get_plan_field(plan, "ReadSchema")
    assert get_shuffle_keys(plan) == []


def test_statistics_push_down_time_filter_and_shuffle_only_partial_aggregates(
    read, plan_of
):
    plan = plan_of(
        statistics.compute_bike_totals(read(TRIPS), MIDNIGHT, hour_window=1.5)
    )
    assert "GreaterThan(start_time,2025-06-01T22:30)" in get_plan_field(
        plan, "PushedFilters"
    )
    assert "partial_sum" in plan
    assert get_shuffle_keys(plan) == ["system_id, bike_id"]


def test_merge_shuffles_and_sorts_snapshots_once(read, plan_of):
    plan = plan_of(merge.merge_bikes(merge.turning_points(read(STAGING), read(BIKES))))
    assert get_shuffle_keys(plan) == ["system_id, bike_id"]
    assert len(re.findall(r"\(\d+\) Sort\b", plan)) == 1


def test_rebuilding_trips_shuffles_once_and_prunes_rental_uri_columns(
    spark, read, plan_of
):
    transitions_df = merge.turning_points(read(STAGING), empty_table(spark, BIKES))
    plan = plan_of(merge.merge_trips(transitions_df, empty_table(spark, TRIPS)))
    assert get_shuffle_keys(plan) == ["system_id, bike_id"]
    assert "rental_uri" not in get_plan_field(plan, "ReadSchema")


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (history.absences, STAGING),
        (history.free_spells, STAGING),
        (history.plan_periods, STAGING),
        (history.time_budgets, STAGING),
        (history.silent_moves, STAGING),
        (history.battery_swaps, STAGING),
        (history.clock_faults, STAGING),
        (trips.chains, TRIPS),
        (trips.daily_utilization, TRIPS),
        (trips.odometers, TRIPS),
    ],
)
def test_history_operators_shuffle_once_by_bike_and_prune_rental_uri_columns(
    read, plan_of, operator, table
):
    plan = plan_of(operator(read(table)))
    assert get_shuffle_keys(plan) == ["system_id, bike_id"]
    assert "rental_uri" not in get_plan_field(plan, "ReadSchema")


def test_ranking_applies_partial_window_group_limit_before_shuffle(read, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        usage.get_top_bikes(read(TRIPS), MIDNIGHT)
    )


def test_flattening_parses_regular_payload_once_without_shuffle(read, plan_of):
    plan = plan_of(documents.flatten_documents(read(FEED_POLLS)))
    assert plan.count("StructField(bikes,") == 1
    assert get_shuffle_keys(plan) == []


def test_statistics_requests_push_down_earliest_time_filter(spark, read, plan_of):
    requests_df = spark.sql(
        "SELECT named_struct('system_id', 's', 'bike_id', CAST(NULL AS string)) AS scope,"
        " TIMESTAMP_NTZ '2025-06-01 06:00:00' AS time"
    )
    plan = plan_of(statistics.explode_trips_by_scope(read(TRIPS), requests_df))
    assert "GreaterThan(start_time,2025-06-01T06:00)" in get_plan_field(
        plan, "PushedFilters"
    )


def test_trailing_window_prunes_finalized_trip_partitions_by_date(
    spark, tmp_path, store
):
    trip_rows = [
        make_trip("A", -1440 * days - 60, -1440 * days - 50) for days in range(10)
    ]
    data = DataFolder.create(
        tmp_path / "input", trips=trip_rows, current_free_bikes=[listing(0, "A")]
    )
    merge_snapshots_trips(spark, data.path, store.root)
    recent_df = read_trips(store.current(), since=at_minute(-3 * 1440))
    assert len(recent_df.inputFiles()) == recent_df.count() == 3


def test_search_replay_scans_staging_at_most_twice(spark, awkward, read, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_replay = searches.replay_searches

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def replay_with_row_count(searches_df, staging_df):
        return original_replay(
            searches_df, staging_df.mapInArrow(count_rows, staging_df.schema)
        )

    monkeypatch.setattr(searches, "replay_searches", replay_with_row_count)
    assert search_jobs.search_replay(spark, awkward.path).collect()
    assert 0 < rows_read.value <= 2 * read(STAGING).count()
