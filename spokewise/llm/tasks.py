"""Helpers to run batch functions over text columns with bounded memory and attach the results."""

import pickle
from collections.abc import Callable, Hashable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokewise.llm.arrays import sizes_to_offsets, find_runs
from spokewise.operators.skew import join_lookup

BATCH_BYTES = 4 * 2**20
MAX_MODEL_BYTES = 256 * 2**20
# Narrow rows take several times their size in a hash table, and Python workers need the memory.
_BROADCAST_FRACTION = 1 / 4
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def text_of(column: str) -> Column:
    """Cast a column to string, mapping null to empty and invalid UTF-8 to U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `BATCH_BYTES`, unless the session sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Split a batch at row boundaries into slices that exceed `max_bytes` by less than one text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return [
        slice(start, start + size)
        for start, size in zip(*find_runs(offsets // max_bytes))
    ]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists or arrays keyed by column name."""
    return pa.RecordBatch.from_arrays(
        [columns[name] for name in schema.names], schema=schema
    )


def map_texts(
    df: DataFrame,
    batch_fn: Callable[..., Columns],
    ddl: str,
    max_bytes: int = 2 * BATCH_BYTES,
) -> DataFrame:
    """Map each slice of input rows to any number of output rows.

    `batch_fn` receives the columns of `df` as Arrow arrays. The first must be the text column,
    whose byte size determines the slices.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch.column(0), max_bytes):
                yield to_record_batch(batch_fn(*batch[row_slice].columns), schema)

    return df.mapInArrow(process_slices, ddl)


def make_text_udf(
    batch_fn: Callable[..., Columns], ddl: str, max_bytes: int = BATCH_BYTES // 4
) -> Callable[..., Column]:
    """Create an Arrow UDF that slices its input like `map_texts` and returns one struct per row."""
    schema = arrow_schema(ddl)

    @F.arrow_udf(StructType.fromDDL(ddl))
    def process_slices(*inputs: pa.Array) -> pa.Array:
        results = [
            to_record_batch(
                batch_fn(*(column[row_slice] for column in inputs)), schema
            ).to_struct_array()
            for row_slice in slice_by_bytes(inputs[0], max_bytes)
        ]
        return pa.concat_arrays(results) if results else pa.array([], pa.struct(schema))

    return process_slices


def with_derived_columns(
    df: DataFrame,
    struct_expr: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace columns derived from an expensive struct expression, evaluating it once."""
    limit_arrow_batch_size(df.sparkSession)
    result_col = unique_column_name(df, "_result")
    # A filter cannot be pushed below a generator, where it would compute the struct a second time.
    df = df.withColumn(result_col, F.explode(F.array(struct_expr)))
    return df.withColumns(dict(derive_columns(F.col(result_col)))).drop(result_col)


def fields(*names: str) -> Callable[[Column], dict[str, Column]]:
    """Return a `with_derived_columns` callback that selects the named struct fields unchanged."""
    return lambda result: {name: result[name] for name in names}


def unique_column_name(df: DataFrame, name: str = "_work") -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def look_up(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a materialized lookup table, broadcasting it if small and salting hot keys otherwise."""
    return join_lookup(df, lookup, join_keys, [spread_by], how, _BROADCAST_FRACTION)


def with_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Left join `lookup` on `key` and add its `value` as `output_col`, for any input schema."""
    keyed = df.select(F.struct("*").alias("row"), key.alias("key"))
    keyed = keyed.withColumn("spread", F.xxhash64(F.col("row").cast("string")))
    joined = look_up(keyed, lookup.select("key", "value"), ["key"], "spread", "left")
    return joined.select("row.*", F.col("value").alias(output_col))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model after checking its size. Each Python worker deserializes it only once."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(f"a model of {len(payload)} bytes is too large to broadcast")
    return spark.sparkContext.broadcast(_PickleByValue(payload))


class _PickleByValue:
    """Wrapper that unpickles as the model, even on workers that cannot import this package."""

    def __init__(self, payload: bytes):
        self._payload = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._payload,)


class WorkerCache(dict):
    """Bounded memoization cache for a function of short strings.

    When full, it evicts the newest half of its entries, since frequent keys tend to appear early.
    The function should not reference the cache's owner, or the reference cycle keeps an idle worker
    from freeing them.
    """

    _MAX_KEY_LENGTH = 64

    def __init__(self, compute: Callable[[Any], Any], capacity: int):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(key) <= self._MAX_KEY_LENGTH:
            if len(self) >= self._capacity:
                while len(self) > self._capacity // 2:
                    self.popitem()
            self[key] = value
        return value
