"""Skew-tolerant joins, running aggregates and rankings."""

import json
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from spokewise.functions.columns import ColumnOrName, sum_columns
from spokewise.functions.windows import before, so_far
from spokewise.sources.scratch import checkpoint_reliably

MAX_BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 200_000
MAX_ROWS_PER_WINDOW = 1_000_000
ROWS_PER_TASK = 500_000
MIN_ROWS_PER_BATCH = 50_000
BATCH_COLUMNS = ("_batch", "_is_batched")
# Any key outside the N largest holds less than 1/N of the rows.
_MAX_HOT_KEYS = 10_000
_SALTS_PER_TASK = 4
# Above this partition count, Spark defaults to a sort-based shuffle, which spills sooner than
# using fewer, larger partitions would.
_BYPASS_MERGE_THRESHOLD = 200
_MAX_OVERFILL = 5


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    broadcast_fraction: float = 1.0,
    *,
    fans_out: bool = False,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    Estimating the lookup's size triggers an action, so it should be stored or checkpointed. A small
    lookup is broadcast to avoid a shuffle. Otherwise each hot key is salted by a hash of the
    `spread_by` columns, with a salt count proportional to its size.

    Memory-constrained jobs can scale down the broadcast threshold with `broadcast_fraction`. Set
    `fans_out` if the lookup may have many rows per key, so that keys are sized by their join output.
    `derived` columns are computed from the lookup's own columns after it is shuffled.
    """
    full_lookup = lookup.withColumns(derived) if derived else lookup
    size_bytes = _estimate_size_bytes(full_lookup)
    if size_bytes <= MAX_BROADCAST_BYTES * broadcast_fraction:
        return df.join(F.broadcast(full_lookup), [*keys], how)
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    required_salts = F.ceil(F.col("_rows") / ROWS_PER_SALT)
    if fans_out:
        key_counts = key_counts.join(
            lookup.groupBy(*keys).agg(F.count("*").alias("_matches")), [*keys]
        )
        fanout_salts = F.ceil(F.col("_rows") / ROWS_PER_SALT * F.col("_matches"))
        required_salts = F.least(
            fanout_salts, "_rows", F.lit(_SALTS_PER_TASK * _get_shuffle_partitions(df))
        )
    salt_counts = checkpoint_reliably(
        key_counts.select(*keys, required_salts.alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(F.broadcast(salt_counts), [*keys], "left")
        return joined.withColumn("_salt", salt).drop("_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = with_salt(df, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated = with_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    if derived:
        # Derived columns widen the rows after the shuffle, so shuffle bytes understate task size.
        num_partitions = max(
            _get_shuffle_partitions(df), estimate_partition_count(lookup)
        )
        replicated = replicated.repartition(num_partitions, *keys, "_salt").withColumns(
            derived
        )
    # A shuffle hash join avoids a sort, but each lookup partition must fit in memory.
    strategy = (
        "shuffle_hash"
        if size_bytes <= MAX_BROADCAST_BYTES * _get_shuffle_partitions(df)
        else "merge"
    )
    return salted_df.join(replicated.hint(strategy), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_in_batches(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    group_col: str,
    match_count_col: str,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Run a fan-out join that co-locates each group's output in a single partition.

    Lookup rows are replicated to the partitions that need them, which avoids shuffling the much
    larger output. `match_count_col` holds the number of lookup rows for each key and is dropped.
    Oversized groups fall back to `join_lookup`, as do all groups if the replicated rows would get
    too little reuse. The output's `BATCH_COLUMNS` tell `with_position_in_group` which rows are
    co-located.
    """
    group_window = Window.partitionBy(group_col)
    columns = [column for column in df.columns if column != match_count_col]
    # Groups with the same minimum key tend to share other keys, so batch them by that key.
    df = checkpoint_reliably(
        df.withColumns(
            {
                "_size": F.sum(match_count_col).over(group_window),
                "_home": F.min(key).over(group_window),
            }
        )
    )

    def join_unbatched(subset: DataFrame) -> DataFrame:
        subset = subset.select(
            *columns, F.lit(0).alias("_batch"), F.lit(False).alias("_is_batched")
        )
        return join_lookup(
            subset, lookup, [key], [group_col], fans_out=True, derived=derived
        )

    total_matches, max_group_size = df.agg(
        F.zeroifnull(F.sum(match_count_col)), F.max("_size")
    ).first()
    # Batches fill unevenly, so target half the average shuffle partition size.
    target_size = total_matches / _get_shuffle_partitions(df) / 2
    batch_size = min(max(target_size, MIN_ROWS_PER_BATCH), MAX_ROWS_PER_WINDOW)
    # Use at least two partitions, as Spark would reshuffle a single one for the join.
    num_batches = max(math.ceil(total_matches / batch_size), 2)
    rows_per_salt = batch_size / _SALTS_PER_TASK
    is_batchable = F.col("_size") <= rows_per_salt
    batched = _assign_batches(
        df.filter(is_batchable), group_col, match_count_col, num_batches, rows_per_salt
    )
    batch_keys = checkpoint_reliably(
        batched.groupBy(key, "_batch").agg(
            F.max(match_count_col).alias("_copies"),
            F.sum(match_count_col).alias("_pairs"),
        )
    )
    replica_count, output_count, max_batch_replicas = (
        batch_keys.groupBy("_batch")
        .agg(F.sum("_copies").alias("_copies"), F.sum("_pairs").alias("_pairs"))
        .agg(F.sum("_copies"), F.sum("_pairs"), F.max("_copies"))
        .first()
    )
    if not output_count or 2 * replica_count > output_count:
        return join_unbatched(df)
    replicated = join_lookup(
        batch_keys.select(key, "_batch"), lookup, [key], ["_batch"], fans_out=True
    )
    replicated = replicated.repartitionById(num_batches, "_batch").withColumns(
        {**(derived or {})}
    )
    strategy = "shuffle_hash" if max_batch_replicas <= ROWS_PER_SALT else "merge"
    colocated = (
        batched.select(*columns, "_batch")
        .repartitionById(num_batches, "_batch")
        .join(replicated.hint(strategy), [key, "_batch"])
        .withColumn("_is_batched", F.lit(True))
    )
    return (
        colocated.unionByName(join_unbatched(df.filter(~is_batchable)))
        if max_group_size > rows_per_salt
        else colocated
    )


def _assign_batches(
    df: DataFrame,
    group_col: str,
    match_count_col: str,
    num_batches: int,
    rows_per_salt: float,
) -> DataFrame:
    """Assign each group a `_batch` by hashing its `_home` key, salting hot keys across batches."""
    salt_counts = checkpoint_reliably(
        df.groupBy("_home")
        .agg(F.ceil(F.sum(match_count_col) / rows_per_salt).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )
    salt = F.pmod(F.xxhash64(group_col), F.coalesce("_salts", F.lit(1)))
    batch_id = F.pmod(F.hash("_home") + salt, F.lit(num_batches)).cast("int")
    return df.join(F.broadcast(salt_counts), "_home", "left").withColumn(
        "_batch", batch_id
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(df: DataFrame) -> int:
    return (
        df.agg(F.sum(sum_columns(map(_estimate_field_bytes, df.schema)))).first()[0]
        or 0
    )


def _estimate_field_bytes(field: StructField) -> Column:
    data_type = field.dataType
    value = F.col(field.name)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return 8 + 8 * F.zeroifnull(F.array_size(value)).cast("bigint")
    if isinstance(
        data_type, StringType | BinaryType | ArrayType | MapType | StructType
    ):
        return 8 + F.zeroifnull(F.octet_length(value.cast("string"))).cast("bigint")
    return F.lit(8)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise run in a few tasks."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(_get_shuffle_partitions(df), num_cores), *keys)


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the number of partitions needed to sort or group `df` in memory.

    This triggers a count, so `df` should be materialized. Spark sizes partitions by compressed
    bytes, which is misleading for highly repetitive rows such as those of a parked bike.
    """
    num_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    if num_partitions <= _MAX_OVERFILL * _BYPASS_MERGE_THRESHOLD:
        num_partitions = min(num_partitions, _BYPASS_MERGE_THRESHOLD)
    return max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)


def split_by_key_size(
    df: DataFrame, key: str, max_rows: int, spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows whose key has at most `max_rows` rows and the rest (None if empty)."""
    df = checkpoint_reliably(df)
    large_keys = df.groupBy(key).count().filter(F.col("count") > max_rows).select(key)
    if large_keys.isEmpty():
        return df, None
    large_keys = checkpoint_reliably(large_keys)
    small_key_df = join_lookup(df, large_keys, [key], spread_by, "left_anti")
    return small_key_df, join_lookup(df, large_keys, [key], spread_by, "left_semi")


def get_block_for_hot_keys(
    df: DataFrame, keys: Sequence[str], block: Column
) -> Column | None:
    """Return a running-aggregate `block` that splits only hot keys, or None if there are none."""
    key_hash = F.xxhash64(*keys)
    hot_key_counts = (
        df.groupBy(key_hash).count().filter(F.col("count") > MAX_ROWS_PER_WINDOW)
    )
    hot_hashes = [
        row[0] for row in hot_key_counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    ]
    return F.when(key_hash.isin(hot_hashes), block).otherwise(0) if hot_hashes else None


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    block: Column | None,
    order: Sequence[ColumnOrName],
    **sums: Column,
) -> DataFrame:
    """Add cumulative sum columns per key, up to and including the current row.

    `block` must be non-decreasing along `order`, such as a timestamp truncated to the hour. Blocks
    are summed in parallel, and only one subtotal per block is carried forward within the key. If
    `block` is None, each key is summed in a single window partition.
    """

    def add_null_safe(carry: Column, block_sum: Column) -> Column:
        return F.coalesce(carry + block_sum, carry, block_sum)

    return _with_running_aggregate(
        df, keys, block, order, sums, F.sum, add_null_safe, so_far
    )


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    block: Column | None,
    order: Sequence[ColumnOrName],
    **maxima: Column,
) -> DataFrame:
    """Add running maximum columns per key, excluding the current row; see `running_sum`."""
    return _with_running_aggregate(
        df, keys, block, order, maxima, F.max, F.greatest, before
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    block: Column | None,
    order: Sequence[ColumnOrName],
    values: dict[str, Column],
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
    frame: Callable[[WindowSpec], WindowSpec],
) -> DataFrame:
    if block is None:
        key_window = frame(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumns(
            {name: aggregate(v).over(key_window) for name, v in values.items()}
        )
    blocked_df = df.withColumn("_block", block)
    block_key = [*keys, "_block"]
    preceding_blocks = before(Window.partitionBy(*keys).orderBy("_block"))
    block_window = frame(Window.partitionBy(*block_key).orderBy(*order))
    carry_cols = [f"_carried_{name}" for name in values]
    carry_df = (
        blocked_df.groupBy(*block_key)
        .agg(
            *(
                aggregate(value).alias(carry)
                for carry, value in zip(carry_cols, values.values())
            )
        )
        .withColumns(
            {carry: aggregate(carry).over(preceding_blocks) for carry in carry_cols}
        )
    )
    results = {
        name: combine(F.col(carry), aggregate(value).over(block_window))
        for carry, (name, value) in zip(carry_cols, values.items())
    }
    return (
        blocked_df.join(carry_df, block_key)
        .withColumns(results)
        .drop("_block", *carry_cols)
    )


def with_list_position(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort by `order`, which must have no ties, and add a 1-based row number as `list_position`.

    The sort range-partitions the data across all tasks. Per-partition row counts then give the
    offsets that convert row IDs to global positions. The result stays sorted.
    """
    sorted_df = _sort_with_row_ids(df, order)
    offsets, position = {}, 1
    for partition_id, first_id, row_count in sorted(
        _summarize_partitions(sorted_df).collect()
    ):
        offsets[partition_id] = position - first_id
        position += row_count
    offsets_json = json.dumps(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    positions = (
        F.col("_id") + F.from_json(F.lit(offsets_json), "array<bigint>")[F.col("_task")]
    )
    return sorted_df.select(*df.columns, positions.alias("list_position"))


def with_position_in_group(
    df: DataFrame,
    group_col: str,
    order: Sequence[ColumnOrName],
    *,
    in_batches: bool = False,
) -> DataFrame:
    """Number rows like `with_list_position`, but per group. A group may span many partitions.

    Rows with a null group are dropped. Set `in_batches` for output of `join_in_batches`, so that
    co-located groups are numbered without a shuffle.
    """
    if in_batches:
        row_number = F.row_number().over(
            Window.partitionBy("_batch", group_col).orderBy(*order)
        )
        batched = checkpoint_reliably(
            df.filter(F.col("_is_batched") & F.isnotnull(group_col))
            .withColumn("list_position", row_number.cast("bigint"))
            .drop(*BATCH_COLUMNS)
        )
        unbatched = df.filter(~F.col("_is_batched")).drop(*BATCH_COLUMNS)
        return batched.unionByName(with_position_in_group(unbatched, group_col, order))
    sorted_df = _sort_with_row_ids(df, [group_col, *order])
    running_count = F.sum("_size").over(
        so_far(Window.partitionBy(group_col).orderBy("_task"))
    )
    offset = running_count - F.col("_size") + 1 - F.col("_first_id")
    offsets = checkpoint_reliably(
        _summarize_partitions(sorted_df, group_col).select(
            group_col, "_task", offset.alias("_shift")
        )
    )
    return join_lookup(sorted_df, offsets, [group_col, "_task"], ["_id"]).select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias("list_position")
    )


def _sort_with_row_ids(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    id_columns = {
        "_task": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    return checkpoint_reliably(df.orderBy(*order).withColumns(id_columns))


def _summarize_partitions(sorted_df: DataFrame, *group_cols: str) -> DataFrame:
    return sorted_df.groupBy(*group_cols, "_task").agg(
        F.min("_id").alias("_first_id"), F.count("*").alias("_size")
    )
