"""Tests that the skew helpers match plain joins and windows while distributing hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokewise.functions.windows import before, so_far
from spokewise.operators import skew
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and some values are null."""
    return spark.range(4000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 41) AS key", "nullif(hash(id) % 9, 3) AS value"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(30).selectExpr("id AS key", "concat('key ', id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "strategy"), [(0, "SortMergeJoin"), (300, "ShuffledHashJoin")]
)
def test_salted_join_matches_plain_join(
    rows, lookup, without_broadcasts, monkeypatch, capsys, how, limit, strategy
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    joined = skew.join_lookup(rows, lookup, ["key"], ["id"], how)
    joined.explain()
    assert strategy in capsys.readouterr().out
    assert_same_rows(joined, collect_rows(rows.join(lookup, "key", how)))


def test_salted_join_distributes_hot_key(rows, lookup, without_broadcasts, many_tasks):
    joined = skew.join_lookup(rows, lookup, ["key"], ["id"])
    joined = joined.withColumn("task", F.spark_partition_id())
    hot_key_partitions = [
        row["task"] for row in collect_rows(joined) if row["key"] == 0
    ]
    assert (
        max(map(hot_key_partitions.count, set(hot_key_partitions)))
        < len(hot_key_partitions) / 3
    )


@pytest.mark.parametrize("in_blocks", [True, False])
def test_running_aggregates_match_single_window(rows, in_blocks):
    window = Window.partitionBy("key").orderBy("id")
    value = F.col("value")
    block = F.floor(F.col("id") / 100) if in_blocks else None
    kwargs = {"keys": ["key"], "block": block, "order": ["id"]}
    expected = rows.withColumn("total", F.sum(value).over(so_far(window)))
    assert_same_rows(
        skew.running_sum(rows, **kwargs, total=value), collect_rows(expected)
    )
    expected = rows.withColumn("most", F.max(value).over(before(window)))
    assert_same_rows(
        skew.running_max_before(rows, **kwargs, most=value), collect_rows(expected)
    )


def test_only_hot_keys_are_split_into_blocks(rows, monkeypatch):
    assert skew.get_block_for_hot_keys(rows, ["key"], F.col("id")) is None
    monkeypatch.setattr(skew, "MAX_ROWS_PER_WINDOW", 100)
    block = skew.get_block_for_hot_keys(rows, ["key"], F.col("id"))
    assert {row.key for row in rows.filter(block != 0).collect()} == {0}


def test_global_row_numbers_preserve_order_across_partitions(rows, many_tasks):
    numbered = skew.with_list_position(rows, ["key", F.desc("id")])
    assert numbered.rdd.getNumPartitions() > 1
    actual = numbered.collect()
    assert [row.list_position for row in actual] == list(range(1, 4001))
    assert actual == sorted(actual, key=lambda row: (row.key, -row.id))


def test_rows_are_numbered_per_group_across_partitions(rows, many_tasks):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    numbered = skew.with_position_in_group(rows, "key", ["value", "id"])
    assert_same_rows(
        numbered, collect_rows(rows.withColumn("list_position", row_number))
    )


def test_keys_are_split_by_row_count(rows):
    small, large = skew.split_by_key_size(rows, "key", 100, ["id"])
    assert_same_rows(large, collect_rows(rows.filter("key = 0")))
    assert_same_rows(small, collect_rows(rows.filter("key != 0")))
    assert skew.split_by_key_size(rows, "key", 4000, ["id"])[1] is None
