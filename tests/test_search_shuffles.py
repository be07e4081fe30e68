"""Tests for the shuffle behavior and edge-case handling of the search log jobs."""

import re
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokewise.operators import proximity, skew
from spokewise.plans import sql
from spokewise.plans.catalog import JOBS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import DataFolder, at_minute, make_bike, listing


def search(request_id, minutes=0, **overrides):
    defaults = {
        "lat": "48.75",
        "lon": "2.25",
        "free_since": "60",
        "max_distance": "900",
    }
    return (
        {"request_id": request_id, "requested_at": at_minute(minutes)}
        | defaults
        | overrides
    )


def generate_positions(count, seed=1):
    rng = Random(seed)
    return [
        {
            "lat": 48.75 + rng.uniform(-0.01, 0.01),
            "lon": 2.25 + rng.uniform(-0.01, 0.01),
        }
        for _ in range(count)
    ]


def make_edge_case_searches():
    # These invalid parameters are synthetic test data.
    return [
        *[search(1, 50)] * 2,
        search(2, 60),
        search(3, 125, lat=None, lon="east", free_since=None, max_distance=None),
        search(4, 130, max_distance="0"),
        search(5, 130, lat="131.25", lon="182.25", free_since="1e9"),
        search(6, -30, lat="-48.75", lon="-177.75", max_distance="30000000"),
        search(7, 5000, lat="-0.0", lon="0", free_since="-5", max_distance="30000000"),
        search(8, 2000, lat="0", lon="-0.0", free_since="", max_distance="1"),
    ]


def make_edge_case_bikes():
    positions = [
        *generate_positions(30),
        *generate_positions(2) * 4,
        {"lat": 0.0, "lon": 0.0},
        {"lat": -0.0, "lon": 0.0},
    ]
    bikes = [
        make_bike(str(n), free_state_start=at_minute(4 * n), **coords)
        for n, coords in enumerate(positions)
    ]
    return [
        *bikes,
        make_bike("5", lat=48.7502),
        make_bike(None, lat=48.7501),
        make_bike("flag unknown", is_reserved=None),
        make_bike("time unknown", free_state_start=None),
    ]


def get_shuffle_keys(df, capsys):
    """Return the input column names of each shuffle in the DataFrame's physical plan."""
    df.explain("formatted")
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")


@pytest.fixture
def shuffles(spark, monkeypatch, capsys):
    """Return a list that records the input columns of every shuffle upstream of a checkpoint."""
    recorded_shuffles = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        recorded_shuffles.extend(get_shuffle_keys(df, capsys))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return recorded_shuffles


def test_replay_shuffles_each_listing_once_with_pruned_columns(
    spark, tmp_path, without_broadcasts, monkeypatch, capsys
):
    rows = [
        listing(t, str(n), **coords)
        for t in (0, 200)
        for n, coords in enumerate(generate_positions(20))
    ]
    data = DataFolder.create(
        tmp_path, current_free_bikes=rows, bike_searches=[search(1, 100)]
    )
    lookups = []

    def join_lookup_spy(df, lookup, *args, **kwargs):
        lookups.append(lookup)
        return skew.join_lookup(df, lookup, *args, **kwargs)

    monkeypatch.setattr(proximity, "join_lookup", join_lookup_spy)
    monkeypatch.setattr(proximity, "MAX_SITES_PER_CELL", 5)
    shuffle_inputs = get_shuffle_keys(JOBS["search_replay"](spark, data.path), capsys)
    assert lookups[-1].count() == len(rows)
    assert [columns for columns in shuffle_inputs if "site_lat" in columns] == [
        {"parent", "_salt", "site_lat", "site_lon", "weight"}
    ]


def test_replay_handles_edge_cases(spark, tmp_path, either_join, monkeypatch):
    positions = [
        *generate_positions(12),
        *generate_positions(3),
        {"lat": 0.0, "lon": 0.0},
    ]
    rows = [
        listing(t, str(n), **coords)
        for t in (0, 60, 130)
        for n, coords in enumerate(positions)
    ]
    rows += [rows[0], listing(4000, "last"), listing(0, "other", system_id="t")]
    rows += [listing(125, "flag unknown", is_disabled=None)]
    invalid_rows = [
        listing(0, "nowhere", lat=None),
        listing(0, "no system", system_id=None),
        listing(0, "no time", system_update_time=None),
    ]
    searches = make_edge_case_searches()
    bad_id_searches = [search(None), search(2, 60, free_since="5")]
    valid_data = DataFolder.create(
        tmp_path / "usable", current_free_bikes=rows, bike_searches=searches
    )
    data = DataFolder.create(
        tmp_path / "all",
        current_free_bikes=rows + invalid_rows,
        bike_searches=searches + bad_id_searches,
    )
    monkeypatch.setattr(proximity, "MAX_SITES_PER_CELL", 5)
    monkeypatch.setattr(proximity, "_MAX_BROADCAST_CELLS", 1)
    expected = valid_data.query(sql.statement("search_replay")).to_pylist()
    # Match counts are summed for searches that share an ID; a search with a null ID has no matches.
    next(row for row in expected if row["request_id"] == 2)["match_count"] *= 2
    expected.append({"request_id": None, "match_count": 0, "nearest_meters": None})
    assert_same_rows(JOBS["search_replay"](spark, data.path), expected)


def test_lookup_join_includes_derived_columns(spark, either_join):
    df = spark.range(40).selectExpr("id", "nullif(id % 6, 1) AS key")
    lookup = spark.range(4).toDF("key")
    derived = {"square": F.col("key") ** 2}
    joined = skew.join_lookup(df, lookup, ["key"], ["id"], "left", derived=derived)
    assert_same_rows(
        joined, collect_rows(df.join(lookup.withColumns(derived), "key", "left"))
    )


def test_search_results_are_ranked_without_shuffle(
    spark, tmp_path, either_join, shuffles
):
    bikes = [
        make_bike(str(n), **coords) for n, coords in enumerate(generate_positions(40))
    ]
    searches = [
        search(n, lat=str(coords["lat"]))
        for n, coords in enumerate(generate_positions(30, seed=2))
    ]
    data = DataFolder.create(tmp_path, bikes=bikes, bike_searches=searches)
    expected = data.query(sql.statement("answer_bike_searches")).to_pylist()
    assert_same_rows(JOBS["answer_bike_searches"](spark, data.path), expected)
    assert expected and shuffles
    assert not any({"request_id", "bike_id"} <= columns for columns in shuffles)


@pytest.mark.parametrize("batch_size", [150, 50_000])
def test_answer_bike_searches_handles_edge_cases(
    spark, tmp_path, monkeypatch, batch_size
):
    # Two different searches share a request ID, so their bikes are ranked as a single list.
    searches = [
        *make_edge_case_searches(),
        search(2, 70, lat="48.751"),
        *(search(n, 90) for n in range(10, 30)),
    ]
    valid_data = DataFolder.create(
        tmp_path / "usable", bikes=make_edge_case_bikes(), bike_searches=searches
    )
    data = DataFolder.create(
        tmp_path / "all",
        bikes=[*make_edge_case_bikes(), make_bike("nowhere", lon=None)],
        bike_searches=[*searches, search(None)],
    )
    monkeypatch.setattr(proximity, "MAX_SITES_PER_CELL", 12)
    monkeypatch.setattr(skew, "MIN_ROWS_PER_BATCH", batch_size)
    expected = valid_data.query(sql.statement("answer_bike_searches")).to_pylist()
    assert_same_rows(JOBS["answer_bike_searches"](spark, data.path), expected)


@pytest.mark.parametrize(
    "name", ["answer_bike_searches", "nearest_bikes", "search_replay"]
)
@pytest.mark.parametrize("has_searches", [True, False])
def test_search_jobs_handle_missing_searches_or_bikes(
    spark, tmp_path, name, has_searches
):
    bike_tables = {"bikes": [make_bike("A")], "current_free_bikes": [listing(0, "A")]}
    data = DataFolder.create(
        tmp_path, **{"bike_searches": [search(1)]} if has_searches else bike_tables
    )
    assert_same_rows(
        JOBS[name](spark, data.path), data.query(sql.statement(name)).to_pylist()
    )


def test_batching_distributes_hot_key_and_excludes_oversized_group(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_BATCH", 1)
    # Group 0 matches all 100 join keys; each of the other 300 groups matches only key 0.
    df = spark.range(400).selectExpr(
        "if(id < 100, 0, id) AS group", "if(id < 100, id, 0) AS key", "10 AS matches"
    )
    lookup = spark.range(1000).selectExpr("id AS item", "id % 100 AS key")
    joined = skew.join_in_batches(df, lookup, "key", "group", "matches")
    assert {row.group for row in joined.filter("NOT _is_batched").collect()} == {0}
    partition_counts = (
        joined.filter("_is_batched").groupBy(F.spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in partition_counts) < 3000 / 4
    row_number = F.row_number().over(Window.partitionBy("group").orderBy("item"))
    expected = (
        df.join(lookup, "key").drop("matches").withColumn("list_position", row_number)
    )
    numbered = skew.with_position_in_group(joined, "group", ["item"], in_batches=True)
    assert_same_rows(numbered, collect_rows(expected))


def test_lookup_is_not_replicated_for_groups_with_disjoint_keys(spark):
    df = spark.range(50).selectExpr("id AS group", "id AS key", "2 AS matches")
    lookup = spark.range(100).selectExpr("id AS item", "id % 50 AS key")
    joined = skew.join_in_batches(df, lookup, "key", "group", "matches")
    assert [row["_is_batched"] for row in joined.collect()] == [False] * 100


def test_nearest_bikes_shuffles_candidate_cells_once_per_distance_bound(
    spark, tmp_path, monkeypatch, shuffles
):
    bikes = [
        make_bike(str(n), **coords) for n, coords in enumerate(generate_positions(60))
    ]
    searches = [
        search(n, lat=str(coords["lat"]))
        for n, coords in enumerate(generate_positions(30, seed=2))
    ]
    data = DataFolder.create(tmp_path, bikes=bikes, bike_searches=searches)
    monkeypatch.setattr(proximity, "MAX_SITES_PER_CELL", 30)
    expected = data.query(sql.statement("nearest_bikes")).to_pylist()
    assert_same_rows(JOBS["nearest_bikes"](spark, data.path), expected)
    # One distance bound comes from the children of the town's grid cell, and one from their bikes.
    assert sum({"lat", "parent"} <= columns for columns in shuffles) == 2
    assert not any("x" in columns for columns in shuffles)


def test_nearest_bikes_handles_edge_cases(spark, tmp_path, either_join, monkeypatch):
    search_input = {"bike_searches": [*make_edge_case_searches(), search(None)]}
    data = DataFolder.create(tmp_path, bikes=make_edge_case_bikes(), **search_input)
    monkeypatch.setattr(proximity, "MAX_SITES_PER_CELL", 20)
    expected = data.query(sql.statement("nearest_bikes")).to_pylist()
    assert_same_rows(JOBS["nearest_bikes"](spark, data.path), expected)
