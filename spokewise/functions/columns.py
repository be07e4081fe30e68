"""Helpers for composing column expressions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column, treating a string as a column name as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that it can be negated safely."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [`low`, `high`]. Null becomes `high`, because `least` skips nulls."""
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of numbers or intervals, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | Column | None = None
) -> Column:
    """Return the label of the first true condition. Later conditions are not evaluated."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Emit one row for each label whose condition is true."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    return F.explode(F.array_compact(labels))


def explode_rows(column_names: Sequence[str], *rows: Sequence[ColumnOrName]) -> Column:
    """Emit one row for each entry in `rows`, with its values aliased to `column_names`."""
    return F.stack(F.lit(len(rows)), *(value for row in rows for value in row)).alias(
        *column_names
    )
