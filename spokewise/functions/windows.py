"""Shared window specifications."""

from pyspark.sql import Window, WindowSpec

from spokewise.functions.columns import ColumnOrName
from spokewise.model import BIKE_KEY


def bike_window(*order_by: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by bike and optionally ordered by `order_by`.

    A bike has at most one row per snapshot, so partition size scales with history length rather
    than fleet size.
    """
    window = Window.partitionBy(*BIKE_KEY)
    return window.orderBy(*order_by) if order_by else window


def so_far(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame of an ordered window to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
