"""Tables partitioned by day, so that a run reads and rewrites only the affected days."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import DAY, to_epoch_day, period_index
from spokewise.model import Table
from spokewise.sources.scratch import checkpoint_reliably
from spokewise.sources.store import Transaction, Version

_PARTITION_PREFIX = "day_"


def day_partition_name(time_col: str) -> Column:
    """Return a timestamp's partition name. Epoch days also handle times from faulty clocks."""
    return F.concat(
        F.lit(_PARTITION_PREFIX), period_index(time_col, DAY).cast("string")
    )


def list_day_partitions(
    version: Version, table: Table, since: datetime | None = None
) -> list[str]:
    """List a table's day partitions, starting from the day of `since` if given."""
    days = [
        partition
        for partition in version.parts(table)
        if partition.startswith(_PARTITION_PREFIX)
    ]
    return [
        day
        for day in days
        if not since or int(day.removeprefix(_PARTITION_PREFIX)) >= to_epoch_day(since)
    ]


def pop_day_partitions(
    txn: Transaction, table: Table, df: DataFrame, time_col: str
) -> DataFrame:
    """Remove the partitions for the days in `df[time_col]` and return their rows."""
    days = (
        df.select(day_partition_name(time_col)).distinct().collect()
        if txn.parts(table)
        else []
    )
    return txn.take(table, [day for (day,) in days])


def upsert_by_day(
    txn: Transaction, table: Table, df: DataFrame, time_col: str
) -> DataFrame:
    """Upsert rows by the table's key and return the contents of the written day partitions."""
    if txn.parts(table):
        df = checkpoint_reliably(df)
        unchanged_df = pop_day_partitions(txn, table, df, time_col).join(
            df, [*table.key], "left_anti"
        )
        df = df.unionByName(unchanged_df)
    return txn.extend_parts(table, df, day_partition_name(time_col))
