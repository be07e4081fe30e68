"""Tests that force the code paths for skewed data and very large systems on small inputs."""

from collections import Counter
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from spokewise.model import BIKES, TRIPS
from spokewise.operators import depots, flow_rank, parking, proximity, rebalancing, skew
from spokewise.operators.components import connected_components
from spokewise.plans import sql
from spokewise.plans.catalog import JOBS
from spokewise.sources.tables import read_table
from tests.support.by_hand import group_rows, km
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.graphs import components
from tests.support.tables import DataFolder, make_bike, make_df, make_trip

SEARCH_JOBS = (
    "answer_bike_searches",
    "nearest_bikes",
    "search_replay",
    "search_pickups",
    "bike_neighbours",
)
TRIP_SEQUENCE_JOBS = (
    "trip_quality_split",
    "relocations_between_trips",
    "bike_daily_utilization",
    "trip_chains",
    "bike_odometer",
    "trailing_usage_by_hour",
)


@pytest.mark.parametrize("name", SEARCH_JOBS)
def test_splitting_cells_preserves_results(spark, awkward, monkeypatch, name):
    monkeypatch.setattr(
        proximity, "MAX_SITES_PER_CELL", 2 if name.startswith("search") else 12
    )
    expected = awkward.query(sql.statement(name)).to_pylist()
    assert_same_rows(JOBS[name](spark, awkward.path), expected)


@pytest.mark.parametrize(
    "name", ["snapshot_bike_changes", "answer_stats_requests", "search_replay"]
)
def test_disabling_broadcast_joins_preserves_results(
    spark, awkward, without_broadcasts, name
):
    expected = awkward.query(sql.statement(name)).to_pylist()
    assert_same_rows(JOBS[name](spark, awkward.path), expected)


@pytest.mark.parametrize("name", TRIP_SEQUENCE_JOBS)
def test_splitting_window_partitions_by_hour_preserves_results(
    spark, awkward, monkeypatch, name
):
    expected = collect_rows(JOBS[name](spark, awkward.path))
    monkeypatch.setattr(skew, "MAX_ROWS_PER_WINDOW", 20)
    assert_same_rows(JOBS[name](spark, awkward.path), expected)


def test_dense_cluster_is_counted_without_materializing_all_pairs(spark):
    points_df = spark.range(10_000).selectExpr(
        "48 + id DIV 100 * 1e-5D AS lat", "2 + id % 100 * 1e-5D AS lon", "250 AS radius"
    )
    sites_df = points_df.selectExpr("lat AS site_lat", "lon AS site_lon", "1 AS weight")
    matches_df = proximity.join_sites_within_radius(
        points_df, sites_df, nearest=0, count_rest=True
    )
    row_count, total_weight = matches_df.selectExpr("count(*)", "sum(weight)").first()
    assert total_weight == 10_000**2
    assert row_count <= 8 * 10_000


def test_colocated_sites_are_split_by_join_condition_columns(spark):
    sites_df = spark.range(5000).selectExpr(
        "0F AS site_lat", "0F AS site_lon", "1 AS weight", "id", "id DIV 1000 AS hour"
    )
    probes_df = spark.range(6).selectExpr(
        "0D AS lat", "0D AS lon", "10 AS radius", "id AS since"
    )
    criteria = proximity.JoinCriteria(
        condition=F.expr("hour >= since"), rising=["hour"]
    )
    counts_df = (
        proximity.join_sites_within_radius(probes_df, sites_df, criteria)
        .groupBy("since")
        .count()
    )
    assert dict(counts_df.collect()) == {
        since: 5000 - 1000 * since for since in range(5)
    }


def test_long_chain_of_bikes_forms_one_cluster_across_antimeridian(spark):
    lon_step = 0.095 / km(0, 0, 0, 1)
    lons = [
        (179.9 + lon_step * index + 180) % 360 - 180 for index in (*range(300), 301)
    ]
    bikes = [
        make_bike(f"{index:03}", lat=0.001, lon=lon) for index, lon in enumerate(lons)
    ]
    actual = parking.cluster_parked_bikes(make_df(spark, BIKES, bikes)).collect()
    assert Counter((row.cluster_id, row.cluster_size) for row in actual) == {
        ("000", 300): 300,
        ("300", 1): 1,
    }


def test_connected_components_are_merged_across_batches(spark, settings, monkeypatch):
    rng = Random(1)
    nodes = [f"{number:04}" for number in rng.sample(range(10_000), 400)]
    path = nodes[:200]
    hub = nodes[200]
    spokes = nodes[201:350]
    edges = [
        *zip(path, path[1:]),
        *((spoke, hub) for spoke in spokes),
        (nodes[-1], nodes[-1]),
    ]
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    monkeypatch.setattr("spokewise.operators.components.LINKS_PER_TASK", 20)
    components_df = connected_components(
        spark.createDataFrame([(node,) for node in nodes], "node string"),
        spark.createDataFrame(edges, "a string, b string"),
    )
    groups = group_rows(collect_rows(components_df), "component").values()
    actual = [[row["node"] for row in group] for group in groups]
    assert sorted(map(sorted, actual)) == sorted(map(sorted, components(nodes, edges)))
    assert all(
        group[0]["component"] == min(members) for group, members in zip(groups, actual)
    )


def test_distributed_ranking_matches_single_task(spark, awkward):
    trips_df = read_table(spark, awkward.path, TRIPS)
    single_task_df = flow_rank.compute_stationary_distribution(trips_df)
    distributed_df = flow_rank.compute_stationary_distribution(
        trips_df, max_routes_per_task=10
    )
    assert_same_shares(distributed_df, single_task_df)


def test_distributed_ranking_stops_on_convergence(spark, monkeypatch):
    rng = Random(2)
    advance_spy = Mock(wraps=flow_rank._advanced)
    monkeypatch.setattr(flow_rank, "_advanced", advance_spy)
    # The last cell is a dangling node: no trip starts there.
    lats = [48.705 + cell / 100 for cell in range(8)]
    trip_rows = [
        make_trip(
            "A", -n, 1 - n, start_lat=rng.choice(lats[:-1]), end_lat=rng.choice(lats)
        )
        for n in range(1, 600)
    ]
    trips_df = make_df(spark, TRIPS, trip_rows)
    distributed_df = flow_rank.compute_stationary_distribution(
        trips_df, max_routes_per_task=0
    )
    assert_same_shares(
        distributed_df, flow_rank.compute_stationary_distribution(trips_df)
    )
    assert 1 < advance_spy.call_count <= 6


def assert_same_shares(actual, expected):
    actual, expected = (
        {row[:3]: row[3] for row in df.collect()} for df in (actual, expected)
    )
    assert actual == pytest.approx(expected, rel=0, abs=1e-9)


def test_distributed_depot_placement_matches_single_task(spark, awkward):
    trips_df = read_table(spark, awkward.path, TRIPS)
    distributed_df = depots.compute_depot_sites(trips_df, max_points_per_task=0)
    assert_same_rows(distributed_df, collect_rows(depots.compute_depot_sites(trips_df)))


@pytest.mark.parametrize(
    ("extent", "hop", "drift"),
    [(80, 4, 3), (250, 1, 0), (4000, 40, 0)],
    ids=["drifting", "thin", "far-flung"],
)
def test_blockwise_plan_balances_all_cells_at_near_optimal_cost(
    spark, extent, hop, drift
):
    rng, surplus = Random(1), Counter()
    for _ in range(1200):
        y = rng.randrange(extent) - 32
        x = rng.randrange(extent) - 32
        surplus[y, x] -= 1
        surplus[y + rng.randint(-hop, hop), x + rng.randint(-hop, hop) + drift] += 1
    cells_df = spark.createDataFrame(
        [("s", *cell, count) for cell, count in surplus.items() if count],
        "system_id string, y bigint, x bigint, surplus bigint",
    )
    optimal_plan = rebalancing.plan_moves(cells_df).collect()
    blockwise_plan = rebalancing.plan_moves(cells_df, max_cells_per_task=300).collect()
    remaining = surplus.copy()
    for move in blockwise_plan:
        source_cell = (move.from_y, move.from_x)
        target_cell = (move.to_y, move.to_x)
        assert surplus[source_cell] > 0 > surplus[target_cell]
        remaining.update({source_cell: -move.bike_count, target_cell: move.bike_count})
    assert not any(remaining.values())
    assert len({move[:5] for move in blockwise_plan}) == len(blockwise_plan)
    cost, optimal_cost = (
        sum(move.bike_count * move.km for move in plan)
        for plan in (blockwise_plan, optimal_plan)
    )
    assert optimal_cost - 1e-6 <= cost <= 1.25 * optimal_cost


def test_worldwide_system_gets_near_optimal_plan_with_default_settings(spark, tmp_path):
    def make_westbound_trip(y, x):
        lats = {"start_lat": (y + 0.5) / 100, "end_lat": (y + 0.5) / 100}
        return make_trip(
            f"{y} {x}",
            -9,
            -5,
            **lats,
            start_lon=(x + 1.5) / 100,
            end_lon=(x + 0.5) / 100,
        )

    trips = [
        make_westbound_trip(y, 32 * block + 31)
        for y in range(10, 13)
        for block in range(-563, 562)
    ]
    moves = JOBS["rebalancing_moves"](
        spark, DataFolder.create(tmp_path, trips=trips).path
    ).collect()
    assert sum(move.bike_count for move in moves) == len(trips) == 3375
    assert sum(move.bike_count * move.km for move in moves) <= 1.25 * 3753


def test_fan_out_join_spreads_hot_key_across_partitions(
    spark, many_tasks, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 1000)
    probes_df = spark.range(500).selectExpr(
        "id AS probe", "IF(id < 450, 0, id) AS parent"
    )
    cells_df = spark.range(200).selectExpr("id AS cell", "0L AS parent")
    joined_df = skew.join_lookup(
        probes_df, cells_df, ["parent"], ["probe"], fans_out=True
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 450 * 200
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
