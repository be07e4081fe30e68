"""Primary key and not-null constraint checks, which Parquet cannot enforce itself."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.columns import any_of
from spokewise.model import Table
from spokewise.operators.skew import estimate_partition_count


class IntegrityError(ValueError):
    """Raised when rows violate a constraint of their target table."""


def find_constraint_violations(
    df: DataFrame, table: Table, deal_by: Sequence[str] = ()
) -> DataFrame:
    """Return the keys that are duplicated or have a null in a required column.

    Rows are repartitioned before counting, since partial aggregation of unique keys wastes memory.
    Partitioning by a subset of the key improves shuffle compression, but the `deal_by` columns
    must not form large groups.
    """
    has_null = any_of(map(F.isnull, table.required))
    return (
        df.select(*table.key, has_null.alias("has_null"))
        .repartition(estimate_partition_count(df), *(deal_by or table.key))
        .groupBy(*table.key)
        .agg(F.count("*").alias("row_count"), F.bool_or("has_null").alias("has_null"))
        .filter("row_count > 1 OR has_null")
    )


def enforce_constraints(
    df: DataFrame, table: Table, deal_by: Sequence[str] = ()
) -> None:
    """Raise an `IntegrityError` with an example if any row violates the table's constraints."""
    if (
        example := find_constraint_violations(df, table, deal_by)
        .orderBy(*table.key)
        .first()
    ):
        raise IntegrityError(
            f"{table.name} breaks its key or not-null rules at {example}"
        )
