"""Parquet tables with atomic multi-table commits.

Jobs write to new directories and then publish a small JSON manifest listing the directories of
every table. Readers use the latest manifest, so they never see a partial transaction, and a job
that stops before committing has no effect. A store supports one writer at a time.

A table may have named partitions, such as dates, which are overwritten or cleared independently.
"""

import json
import re
import time
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from spokewise.model import Table
from spokewise.session import setting
from spokewise.sources.files import Files
from spokewise.sources.tables import empty_table, table_path

# Partition for external files that were registered with a table through `Transaction.adopt`.
ADOPTED = "adopted"

_DEFAULT_PARTITION = "whole"
_SMALL_FOLDER_BYTES = 64 * 2**20
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_FOLDER_NAME_PATTERN = re.compile(r"(?P<commit>\d{8,})-[0-9a-f]{32}")


class Version:
    """The state of all tables in a store as of one commit."""

    def __init__(self, spark: SparkSession, number: int, manifest: dict):
        self.spark = spark
        self.number = number
        self.tables: dict[str, dict[str, list[str]]] = manifest.get("tables", {})
        self.stream_batches: dict[str, int] = manifest.get("stream_batches", {})
        self.merges: list[dict] = manifest.get("merges", [])
        self._adopted_paths: list[str] = manifest.get("adopted_paths", [])

    def listing(self) -> dict:
        """Return the commit manifest for this version."""
        return {
            "tables": self.tables,
            "stream_batches": self.stream_batches,
            "merges": self.merges,
            "adopted_paths": self._adopted_paths,
        }

    def has_adopted(self, path: str) -> bool:
        """Return whether an external path was ever registered, even if its rows were cleared."""
        return Files(self.spark, path).absolute(path) in self._adopted_paths

    def started_from_files(self, table: Table) -> bool:
        """Return whether a table was bootstrapped from a data directory, not created empty."""
        return any(path.endswith(table_path("", table)) for path in self._adopted_paths)

    def parts(self, table: Table) -> list[str]:
        """Return a table's partition names."""
        return list(self.tables.get(table.name, {}))

    def folders(self, table: Table, *partitions: str) -> list[str]:
        """Return the directories of a table, or of the given partitions."""
        paths_by_partition = self.tables.get(table.name, {})
        return [
            path
            for part in partitions or paths_by_partition
            for path in paths_by_partition.get(part, [])
        ]

    def read(self, table: Table, *partitions: str) -> DataFrame:
        """Read a table or the given partitions. Missing tables and partitions read as empty."""
        return self._read_folders(table, self.folders(table, *partitions))

    def read_parts(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read only the given partitions. An empty collection returns no rows."""
        return self._read_folders(
            table, self.folders(table, *partitions) if partitions else []
        )

    def all_parts(self) -> list[list[str]]:
        """Return the directory list for each partition of every table."""
        return [paths for table in self.tables.values() for paths in table.values()]

    def _read_folders(self, table: Table, paths: Collection[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, table)
        return self.spark.read.schema(table.ddl).parquet(*paths)


class Transaction(Version):
    """The next, uncommitted version, with read-your-writes semantics.

    Every write method returns the written rows, read back from their files.
    """

    def __init__(self, spark: SparkSession, number: int, manifest: dict, root: str):
        super().__init__(spark, number, manifest)
        self._root = root
        self._files = Files(spark, root)
        self.written: set[str] = set()

    def adopt(self, table: Table, path: str) -> None:
        """Register external files as a writable table. The files are never copied or modified."""
        path = Files(self.spark, path).absolute(path)
        self._part(table, ADOPTED).append(path)
        self._adopted_paths.append(path)

    def append(
        self, table: Table, df: DataFrame, part: str = _DEFAULT_PARTITION
    ) -> DataFrame:
        """Append rows to a table."""
        path = self._new_folder()
        df.select(*table.columns).write.parquet(path)
        return self._add(table, {part: path})

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with `df`."""
        self.clear(table)
        return self.append(table, df)

    def write_parts(
        self, table: Table, df: DataFrame, part: Column, *, extend: Collection[str] = ()
    ) -> DataFrame:
        """Partition rows by `part` and overwrite the matching partitions.

        Partitions named in `extend` are appended to instead.
        """
        partition_paths = self._write_split(
            df.select(*table.columns, part.alias("part"))
        )
        for name in partition_paths.keys() - set(extend):
            self.clear(table, name)
        return self._add(table, partition_paths)

    def extend_parts(self, table: Table, df: DataFrame, part: Column) -> DataFrame:
        """Append each row to the partition named by `part`, rebalancing to limit the file count."""
        labelled_df = df.select(*table.columns, part.alias("part"))
        return self._add(
            table, self._write_split(labelled_df.hint("rebalance", "part"))
        )

    def move(self, table: Table, part: str, target_part: str) -> None:
        """Move one partition's rows into another as a metadata-only operation."""
        if paths := self.folders(table, part):
            self.clear(table, part)
            self._part(table, target_part).extend(paths)

    def take(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Remove only the given partitions and return their rows."""
        df = self.read_parts(table, partitions)
        for part in partitions:
            self.clear(table, part)
        return df

    def clear(self, table: Table, *partitions: str) -> None:
        """Truncate a table or drop the given partitions. Earlier versions are unaffected."""
        paths_by_partition = self.tables.get(table.name, {})
        for part in partitions or list(paths_by_partition):
            paths_by_partition.pop(part, None)

    def compact(self) -> None:
        """Compact the small directories left by frequent appends into one per partition."""
        for paths in self.all_parts():
            managed_paths = (
                path for path in paths if path.startswith(f"{self._root}/data/")
            )
            small_paths = [
                p for p in managed_paths if self._files.size(p) < _SMALL_FOLDER_BYTES
            ]
            if len(small_paths) > 1:
                compacted_path = self._new_folder()
                df = self.spark.read.parquet(*small_paths, mergeSchema=True)
                df.hint("rebalance").write.parquet(compacted_path)
                paths[:] = [
                    *(path for path in paths if path not in small_paths),
                    compacted_path,
                ]
                self.written.add(compacted_path)

    def _write_split(self, df: DataFrame) -> dict[str, str]:
        path = self._new_folder()
        # With a single file writer, a task sorts and spills even if all its rows share a partition.
        with setting(df.sparkSession, _MAX_FILE_WRITERS_CONF, "8"):
            df.write.partitionBy("part").parquet(path)
        return self._files.partitions(path, "part")

    def _new_folder(self) -> str:
        return f"{self._root}/data/{self.number:08d}-{uuid4().hex}"

    def _part(self, table: Table, part: str) -> list[str]:
        return self.tables.setdefault(table.name, {}).setdefault(part, [])

    def _add(self, table: Table, partition_paths: dict[str, str]) -> DataFrame:
        for part, path in partition_paths.items():
            self._part(table, part).append(path)
        self.written.update(partition_paths.values())
        return self._read_folders(table, partition_paths.values())


class Store:
    """A set of versioned tables under `root`.

    A long-running job deletes the directories it wrote once they have been unreferenced for
    `keep_versions` commits. External files and files from earlier runs are never deleted, but
    `unused_folders` reports which of the latter are safe to delete.
    """

    def __init__(self, spark: SparkSession, root: str, keep_versions: int = 20):
        self.spark = spark
        self._files = Files(spark, root)
        self.root = self._files.absolute(root)
        self._keep_versions = keep_versions
        self._last_use_of_own_folders: dict[str, int] = {}

    def current(self) -> Version:
        """Return the latest committed version."""
        return self.version(self._last_number())

    def version(self, number: int) -> Version:
        """Return the version as of the given commit; 0 is the empty store."""
        return Version(self.spark, number, self._listing(number))

    def keep(self, version: Version) -> None:
        """Exempt this version's directories from automatic cleanup."""
        for paths in version.all_parts():
            for path in paths:
                self._last_use_of_own_folders.pop(path, None)

    def unused_folders(self) -> dict[str, int]:
        """Return directories orphaned by earlier or failed transactions, with their sizes in bytes.

        A directory is in use if it is referenced by a recent version or by a base version for
        merging late snapshots, or if an in-progress transaction may have written it.
        """
        current = self.current()
        data_dir = f"{self.root}/data"
        recent_versions = range(
            max(current.number - self._keep_versions, 0), current.number + 1
        )
        retained_versions = {
            *recent_versions,
            *(merge["commit"] - 1 for merge in current.merges),
        }
        manifest_paths = (
            path
            for n in retained_versions
            for part in self.version(n).all_parts()
            for path in part
        )
        # The writer may have accessed the store through another path, such as a symlink or mount.
        referenced = {
            f"{data_dir}/{path.rpartition('/data/')[2]}" for path in manifest_paths
        }
        orphaned = []
        for name in self._files.names(data_dir) if self._files.exists(data_dir) else []:
            name_match = _FOLDER_NAME_PATTERN.fullmatch(name)
            if name_match and int(name_match["commit"]) <= current.number:
                path = f"{data_dir}/{name}"
                partition_paths = self._files.partitions(path, "part").values()
                is_referenced = not referenced.isdisjoint([path, *partition_paths])
                orphaned += (
                    [part for part in partition_paths if part not in referenced]
                    if is_referenced
                    else [path]
                )
        return {path: self._files.size(path) for path in orphaned}

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error.

        The manifest also records the transaction's duration in `seconds`.
        """
        number = self._last_number()
        start_time = time.perf_counter()
        txn = Transaction(self.spark, number + 1, self._listing(number), self.root)
        yield txn
        manifest = {
            **txn.listing(),
            "seconds": round(time.perf_counter() - start_time, 3),
        }
        self._files.publish_text(self._listing_path(txn.number), json.dumps(manifest))
        self._remove_own_unused_folders(txn)

    def _listing_path(self, number: int) -> str:
        return f"{self.root}/commits/{number:08d}.json"

    def _listing(self, number: int) -> dict:
        return (
            json.loads(self._files.read_text(self._listing_path(number)))
            if number
            else {}
        )

    def _last_number(self) -> int:
        """Find the latest commit number by exponential search, avoiding a long directory listing.

        This relies on commits being numbered without gaps.
        """
        number, stride = 0, 1
        while stride:
            if self._files.exists(self._listing_path(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return number

    def _remove_own_unused_folders(self, txn: Transaction) -> None:
        last_commit_by_path = self._last_use_of_own_folders
        referenced = last_commit_by_path.keys() & {
            path for part in txn.all_parts() for path in part
        }
        last_commit_by_path.update(dict.fromkeys(txn.written | referenced, txn.number))
        for path, last_commit in list(last_commit_by_path.items()):
            if txn.number - last_commit > self._keep_versions:
                self._files.remove(path)
                del last_commit_by_path[path]
