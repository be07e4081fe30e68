"""Shuffle one small record per corpus word, using a few bytes and no JVM work per record.

Records are rows of a NumPy structured array with a `bucket` field. Records with the same
destination are shuffled as one compressed block, and the number of buckets scales with the data
so that each bucket fits in a task.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from spokewise.llm.arrays import mix64, find_runs
from spokewise.llm.tasks import Columns, arrow_schema, to_record_batch, map_texts

RECORDS_PER_BUCKET = 750_000
# Above this many buckets, records are shuffled in multiple stages to avoid small blocks.
MAX_FAN_OUT = 4096
# Approximate cap on the buckets sorted per task, even if spark.sql.shuffle.partitions is low.
BUCKETS_PER_TASK = 16

_SHUFFLE_BLOCK_SCHEMA = "address bigint, size bigint, parcel binary"

_RecordTransform = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Exchange:
    """Shuffles records to group them by bucket.

    A record's destination must depend only on the rows in its partition, not on their order, so
    that a task retried after an executor failure routes the same records to the same destinations.
    """

    record: np.dtype
    buckets: int
    fan_out: int

    @classmethod
    def sized_for(
        cls, spark: SparkSession, record: np.dtype, records: int
    ) -> "Exchange":
        """Create an exchange with enough buckets for the given record count."""
        min_buckets = math.ceil(records / RECORDS_PER_BUCKET)
        return cls(
            record, max(min_buckets, spark.sparkContext.defaultParallelism), MAX_FAN_OUT
        )

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        """Hash-partition 64-bit keys uniformly across the buckets."""
        return mix64(keys) % np.uint64(self.buckets)

    def send(self, texts: DataFrame, map_fn: Callable[..., np.ndarray]) -> DataFrame:
        """Apply `map_fn` to each text batch and pack the records into blocks; see `map_texts`."""

        def pack(*columns: pa.Array) -> Columns:
            return self._pack(
                map_fn(*columns), self._widths[0], TaskContext.get().partitionId()
            )

        return map_texts(texts, pack, _SHUFFLE_BLOCK_SCHEMA)

    def relay(
        self, blocks: DataFrame, reduce_fn: _RecordTransform, settle: _RecordTransform
    ) -> DataFrame:
        """Apply `reduce_fn` to each complete bucket and pack the resulting records into blocks.

        Between shuffle stages, `settle` acts as a combiner: it resolves the co-located records it
        can in place and returns their indices. These keep their current address, which limits skew:
        a key emitted by every batch reaches its bucket from at most `fan_out` intermediate groups,
        regardless of the number of batches.
        """

        def pack(address: int, records: np.ndarray) -> Columns:
            return self._pack(reduce_fn(records), self._widths[0], address)

        return self._at_each_address(
            self._delivered(blocks, settle), pack, _SHUFFLE_BLOCK_SCHEMA
        )

    def receive(
        self, blocks: DataFrame, reduce_fn: Callable[[np.ndarray], Columns], ddl: str
    ) -> DataFrame:
        """Apply `reduce_fn` to each complete bucket and return the resulting rows."""
        return self._at_each_address(
            self._delivered(blocks), lambda _, records: reduce_fn(records), ddl
        )

    @property
    def _widths(self) -> list[int]:
        """The width of the bucket range that each shuffle stage routes a record to.

        All stages but the last use the full fan-out. An input partition holds many buckets' worth
        of records, so too few ranges in the first stage would produce a few oversized blocks.
        """
        extra_stages = 0
        while self.fan_out ** (extra_stages + 1) < self.buckets:
            extra_stages += 1
        min_width = math.ceil(self.buckets / self.fan_out**extra_stages)
        return [
            *(
                min_width * self.fan_out**level
                for level in reversed(range(extra_stages))
            ),
            1,
        ]

    def _delivered(
        self, blocks: DataFrame, settle: _RecordTransform | None = None
    ) -> DataFrame:
        def repack(width: int, address: int, records: np.ndarray) -> Columns:
            if settle:
                records["bucket"][settle(records)] = address
            return self._pack(records, width, address)

        for width in self._widths[1:]:
            blocks = self._at_each_address(
                blocks, partial(repack, width), _SHUFFLE_BLOCK_SCHEMA
            )
        return blocks

    def _at_each_address(
        self,
        blocks: DataFrame,
        group_fn: Callable[[int, np.ndarray], Columns],
        ddl: str,
    ) -> DataFrame:
        schema = arrow_schema(ddl)

        def process_group(group: pa.Table) -> pa.Table:
            sizes = group["size"].to_pylist()
            payloads = group["parcel"].to_pylist()
            records = np.concatenate(list(map(self._unpacked, sizes, payloads))).view(
                self.record
            )
            result = group_fn(group["address"][0].as_py(), records)
            return pa.Table.from_batches([to_record_batch(result, schema)])

        num_partitions = math.ceil(self.buckets / BUCKETS_PER_TASK)
        if num_partitions > int(
            blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            blocks = blocks.repartition(num_partitions, "address")
        return blocks.groupBy("address").applyInArrow(process_group, ddl)

    def _pack(self, records: np.ndarray, width: int, source_id: int) -> Columns:
        """Pack one block per range of `width` buckets. `source_id` picks its address within it."""
        range_ids = records["bucket"] // width
        order = np.argsort((range_ids % self.fan_out).astype(np.uint16), kind="stable")
        range_ids = range_ids[order].astype(np.int64)
        rows = (
            records.view(np.uint8).reshape(-1, self.record.itemsize).take(order, axis=0)
        )
        starts, sizes = find_runs(range_ids)
        # Transpose into byte planes, which compress far better than row-major records.
        planes = (
            rows[start : start + size].T.copy() for start, size in zip(starts, sizes)
        )
        return {
            "address": range_ids[starts] * width + source_id % width,
            "size": sizes,
            "parcel": [pa.compress(plane, "zstd", asbytes=True) for plane in planes],
        }

    def _unpacked(self, size: int, parcel: bytes) -> np.ndarray:
        planes = pa.decompress(parcel, size * self.record.itemsize, "zstd")
        return np.frombuffer(planes, np.uint8).reshape(-1, size).T.ravel()
