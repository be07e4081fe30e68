"""Tests that store commits are atomic and cleanup deletes only the store's own unused files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spokewise.model import Table
from spokewise.sources.scratch import get_scratch_root
from spokewise.sources.store import Store

FIRST = Table("first", {"id": "bigint"})
SECOND = Table("second", {"id": "bigint"})


def ids(version, table):
    return sorted(row.id for row in version.read(table).collect())


def count_data_folders(root: Path):
    return len(list((root / "data").iterdir()))


def test_uncommitted_writes_are_invisible_to_readers(spark, store):
    with store.change() as txn:
        txn.append(FIRST, spark.range(2))
        txn.append(SECOND, spark.range(3))
        assert ids(txn, FIRST) == [0, 1]
        assert ids(store.current(), FIRST) == []
    assert (ids(store.current(), FIRST), ids(store.current(), SECOND)) == (
        [0, 1],
        [0, 1, 2],
    )


def test_failed_transaction_leaves_all_tables_unchanged(spark, store):
    with store.change() as txn:
        txn.append(FIRST, spark.range(2))
    with pytest.raises(InterruptedError), store.change() as txn:
        txn.replace(FIRST, spark.range(5))
        txn.append(SECOND, spark.range(5))
        raise InterruptedError
    assert (ids(store.current(), FIRST), ids(store.current(), SECOND)) == ([0, 1], [])


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.change() as slow_txn:
        slow_txn.append(FIRST, spark.range(5))
        with Store(spark, store.root).change() as fast_txn:
            fast_txn.append(FIRST, spark.range(1))
    assert ids(store.current(), FIRST) == [0]


def test_partitions_are_overwritten_independently(spark, store):
    for df in (spark.range(0, 4), spark.range(3, 6)):
        with store.change() as txn:
            txn.write_parts(FIRST, df, F.floor(F.col("id") / 2))
    assert ids(store.current(), FIRST) == [0, 1, 3, 4, 5]


def test_cleanup_deletes_only_owned_folders_past_retention(spark, tmp_path):
    external_dir = tmp_path / "adopted"
    spark.range(1).write.parquet(str(external_dir))
    with Store(spark, str(tmp_path)).change() as earlier_txn:
        earlier_txn.adopt(FIRST, str(external_dir))
        earlier_txn.append(FIRST, spark.range(1, 2))
    store = Store(spark, str(tmp_path), keep_versions=2)
    versions = []
    for size in range(1, 7):
        with store.change() as txn:
            txn.replace(FIRST, spark.range(size))
        versions.append(store.current())
    assert store.current().number == 7
    assert count_data_folders(tmp_path) == 1 + 3
    assert ids(earlier_txn, FIRST) == [0, 1]
    assert ids(versions[-3], FIRST) == [0, 1, 2, 3]


def test_only_folders_unreferenced_by_retained_versions_are_unused(spark, tmp_path):
    def begin_transaction():
        return Store(spark, str(tmp_path)).change()

    with begin_transaction() as pre_merge_txn:
        pre_merge_txn.append(FIRST, spark.range(1))
    with begin_transaction() as stale_txn:
        stale_txn.merges.append({"commit": stale_txn.number, "until": None})
        stale_txn.replace(FIRST, spark.range(2))
        stale_txn.write_parts(SECOND, spark.range(2), F.col("id"))
    with pytest.raises(InterruptedError), begin_transaction() as failed_txn:
        failed_txn.append(FIRST, spark.range(9))
        raise InterruptedError
    for size in (3, 4):
        with begin_transaction() as recent_txn:
            recent_txn.replace(FIRST, spark.range(size))
            recent_txn.clear(SECOND, "0")
    (tmp_path / "data" / "notes").mkdir()

    with begin_transaction() as open_txn:
        open_txn.append(FIRST, spark.range(5))
        unused = Store(spark, str(tmp_path), keep_versions=1).unused_folders()
    expected = {
        *stale_txn.folders(FIRST),
        *stale_txn.folders(SECOND, "0"),
        *failed_txn.written,
    }
    assert unused.keys() == expected and all(unused.values())
    assert ids(stale_txn, FIRST) == [0, 1]


def test_store_opened_via_symlink_recognizes_referenced_folders(spark, store, tmp_path):
    assert store.unused_folders() == {}
    with store.change() as txn:
        txn.append(FIRST, spark.range(1))
        txn.write_parts(SECOND, spark.range(2), F.col("id"))
    (tmp_path / "link").symlink_to(tmp_path / "store")
    assert Store(spark, str(tmp_path / "link")).unused_folders() == {}


def test_compaction_keeps_all_rows_in_one_folder(spark, store):
    for start in range(3):
        with store.change() as txn:
            txn.append(FIRST, spark.range(start, start + 2))
    with store.change() as txn:
        txn.compact()
    assert len(store.current().folders(FIRST)) == 1
    assert ids(store.current(), FIRST) == [0, 1, 1, 2, 2, 3]


def test_scratch_root_uses_configured_checkpoint_dir(spark):
    assert get_scratch_root(spark) == spark.conf.get("spark.checkpoint.dir")


def test_scratch_root_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
