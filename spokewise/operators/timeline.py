"""Per-system snapshot sequence numbers, used to detect missing bikes as sequence gaps."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import DAY, timestamp_literal
from spokewise.functions.windows import bike_window, with_unbounded_frame
from spokewise.operators.skew import join_lookup
from spokewise.sources.scratch import checkpoint_reliably

# The columns that identify and order a system's snapshots.
PUBLICATION_ORDER = ("system_update_time",)
ARRIVAL_ORDER = ("fetched_at", "poll_id")


def sentinel_snapshot_time() -> Column:
    """Return a timestamp before any real snapshot, used to prepend stored state to a timeline."""
    return timestamp_literal(datetime.min) - F.lit(DAY)


def build_snapshot_timeline(
    df: DataFrame, order: Sequence[str] = PUBLICATION_ORDER
) -> DataFrame:
    """Return one row per system and snapshot, regardless of how many bikes it lists.

    `seq` runs from 1 to `last_seq`. `next_snapshot` and `last_snapshot` are timestamps.
    """
    window = Window.partitionBy("system_id").orderBy(*order)
    return (
        df.select("system_id", *order)
        .distinct()
        .select(
            "*",
            F.row_number().over(window).alias("seq"),
            F.count("*").over(with_unbounded_frame(window)).alias("last_seq"),
            F.lead(order[0]).over(window).alias("next_snapshot"),
            F.max(order[0]).over(with_unbounded_frame(window)).alias("last_snapshot"),
        )
    )


def with_timeline_columns(
    df: DataFrame, order: Sequence[str] = PUBLICATION_ORDER
) -> DataFrame:
    """Join each staged row to its snapshot's columns from `build_snapshot_timeline`."""
    timeline = checkpoint_reliably(build_snapshot_timeline(df, order))
    return join_lookup(df, timeline, ["system_id", *order], spread_by=["bike_id"])


def is_missing_from_next_snapshot(next_seq: Column) -> Column:
    """Check whether a next snapshot exists and omits the bike, whose next row is at `next_seq`."""
    return F.coalesce(next_seq, F.col("last_seq") + 1) > F.col("seq") + 1


def find_departures(df: DataFrame, *lead_cols: str) -> DataFrame:
    """Return the rows whose bike is missing from the system's next snapshot.

    `back_seq` and a `back_` column for each of `lead_cols` come from the bike's next row, and are
    null if it never reappears.
    """
    window = bike_window("seq")
    next_values = {
        f"back_{name}": F.lead(name).over(window) for name in ("seq", *lead_cols)
    }
    return (
        with_timeline_columns(df)
        .withColumns(next_values)
        .filter(is_missing_from_next_snapshot(F.col("back_seq")))
    )
