"""Tests that feed publishing limits shuffles and output size while validating every listing."""

import gzip
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from spokewise.model import STAGING, Table
from spokewise.operators import rotation, skew
from spokewise.plans.history import publish_rotated_feed
from spokewise.session import setting
from spokewise.workflows.archives import PUBLIC_IDS
from tests.support.tables import (
    DataFolder,
    at_minute,
    make_df,
    listing,
    to_epoch_seconds,
)

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
NUM_TASKS = 3


def make_public_id_rows(spark, *listings):
    """Build a DataFrame from (minutes, bike_id) pairs, using lowercased bike IDs as public IDs."""
    rows = [listing(*args) for args in listings]
    id_mappings = [
        {key: row[key] for key in STAGING.key}
        | {"id_since": at_minute(0), "public_id": row["bike_id"].lower()}
        for row in rows
    ]
    public_ids_df = make_df(spark, PUBLIC_IDS, id_mappings)
    return rotation.with_public_ids(
        make_df(spark, STAGING, rows), public_ids_df, NUM_TASKS
    )


def documents(df):
    return rotation.build_public_documents(df, "https://bikes.example", ttl=60)


def test_published_files_are_compressed(spark, tmp_path, store):
    rows = [
        listing(10 * step, f"bike-{number}")
        for step in range(12)
        for number in range(40)
    ]
    data = DataFolder.create(tmp_path / "input", current_free_bikes=rows)
    publish_rotated_feed(spark, data.path, store.root, str(tmp_path / "public"))
    file_contents = [path.read_bytes() for path in tmp_path.glob("public/*/*/part*")]
    assert sum(map(len, file_contents)) < 60 * len(rows)
    assert sum(
        gzip.decompress(content).count(b'"bike_id"') for content in file_contents
    ) == len(rows)


def test_source_rows_and_published_listings_are_each_shuffled_once(spark, capsys):
    def count_shuffles(df):
        df.explain()
        return len(re.findall("Exchange hashpartitioning", capsys.readouterr().out))

    source_df = make_public_id_rows(spark, (0, "A"), (10, "A"))
    published_df = spark.createDataFrame(documents(source_df).toArrow())
    assert count_shuffles(documents(source_df)) == 1
    assert (
        count_shuffles(rotation.find_unmatched_rows(published_df, source_df, NUM_TASKS))
        == 2
    )


def test_reconciliation_reports_missing_duplicate_and_misplaced_listings(spark):
    source_df = make_public_id_rows(
        spark, (0, "A"), (0, "B"), (0, "C"), (10, "A"), (70, "A"), (130, "A")
    )
    corrupted_df = make_public_id_rows(
        spark, (0, "A"), (0, "A"), (10, "A"), (10, "C"), (130, "A")
    )
    expected = [(0, "a", 1), (0, "b", -1), (0, "c", -1), (10, "c", 1), (70, "a", -1)]
    assert sorted(
        rotation.find_unmatched_rows(
            documents(corrupted_df), source_df, NUM_TASKS
        ).collect()
    ) == [
        (to_epoch_seconds(at_minute(minutes)), "s", public_id, count_diff)
        for minutes, public_id, count_diff in expected
    ]


def test_adding_bike_to_published_snapshot_fails(spark, tmp_path, store):
    initial_data = DataFolder.create(
        tmp_path / "first", current_free_bikes=[listing(0, "A")]
    )
    publish_rotated_feed(spark, initial_data.path, store.root)
    rows = [listing(0, "A"), listing(0, "B")]
    updated_data = DataFolder.create(tmp_path / "grown", current_free_bikes=rows)
    with pytest.raises(Exception, match="has gained a bike"):
        publish_rotated_feed(spark, updated_data.path, store.root)


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    parallelism = spark.sparkContext.defaultParallelism
    actual = [
        skew.estimate_partition_count(spark.range(row_count))
        for row_count in (0, 1491, 4000, 20_000)
    ]
    assert actual == [
        max(num_partitions, parallelism) for num_partitions in (0, 150, 200, 2000)
    ]


def test_partitioned_write_uses_concurrent_writers(spark, store, monkeypatch):
    table = Table("numbers", {"id": "bigint"})
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def write_spy(writer, path):
        writer_limits.append(int(spark.conf.get(MAX_WRITERS_CONF)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    with store.change() as transaction:
        transaction.extend_parts(table, spark.range(300), F.col("id") % 30)
    assert 1 < writer_limits[0] < len(transaction.parts(table)) == 30
    assert sorted(row.id for row in transaction.read(table).collect()) == list(
        range(300)
    )
    assert sorted(row.id for row in transaction.read(table, "29").collect()) == list(
        range(29, 300, 30)
    )
    assert spark.conf.get(MAX_WRITERS_CONF) == "0"


def test_setting_is_restored_after_last_overlapping_context_exits(spark):
    first_context, second_context = (
        setting(spark, MAX_WRITERS_CONF, "8") for _ in "12"
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_WRITERS_CONF) == "8"
    assert spark.conf.get(MAX_WRITERS_CONF) == "0"
