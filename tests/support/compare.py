"""Compare a job's output with the expected rows."""

import math

from pyspark.sql import DataFrame

# The arc cosine is poorly conditioned for points that nearly coincide.
_METERS_TOLERANCE = 0.2
_TOLERANCES = {
    **dict.fromkeys(("distance", "moved_meters", "nearest_meters"), _METERS_TOLERANCE),
    **dict.fromkeys(
        ("km", "miles", "nautical_miles", "total_distance"), _METERS_TOLERANCE / 1000
    ),
    "odometer_km": _METERS_TOLERANCE / 1000,
}


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(result: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring row order and comparing floats within a tolerance."""
    actual = collect_rows(result) if isinstance(result, DataFrame) else result
    for row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns {list(row)}, expected {list(expected_row)}"
        mismatched = [
            column
            for column in expected_row
            if not _values_match(column, row[column], expected_row[column])
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ:\n   found {row}\nexpected {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _order(row: dict) -> tuple:
    items = sorted(row.items())
    exact_items = [
        (column, str(v))
        for column, v in items
        if v is not None and not isinstance(v, float)
    ]
    return exact_items, [v for _, v in items if isinstance(v, float)]


def _values_match(column: str, actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=_TOLERANCES.get(column, 1e-6)
        )
    return actual == expected
