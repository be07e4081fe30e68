"""Compress snapshot history into intervals and restore it. Parked bikes rarely change."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.columns import is_true
from spokewise.functions.windows import before, bike_window, so_far
from spokewise.model import BIKE_KEY, LISTING_TYPES, SNAPSHOT_KEY, STAGING
from spokewise.operators.skew import join_lookup
from spokewise.operators.timeline import with_timeline_columns
from spokewise.sources.scratch import checkpoint_reliably

SPAN_COLUMNS = ("first_seen", "last_seen", "snapshot_count")
# A system's snapshot times are grouped into blocks that fit a bigint bitmask, one bit per time.
_BLOCK_SIZE = 64


class Coverage(NamedTuple):
    """Intervals with their `first_seq` to `last_seq` range, and snapshot times with their `seq`."""

    stretches: DataFrame
    times: DataFrame


def unchanged_stretches(rows: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots where only a bike's report time changed into one interval.

    The input may have a subset of the listing columns; the output then has the same subset.
    """
    window = bike_window("seq")
    state = F.struct(
        *(column for column in _get_value_columns(rows) if column != "last_reported")
    )
    is_continued = (F.lead("seq").over(window) == F.col("seq") + 1) & (
        F.lead(state).over(window) == state
    )
    previous_end_row = F.lag("place", default=0).over(window)
    return (
        with_timeline_columns(rows)
        .withColumns(
            {
                "goes_on": is_true(is_continued),
                "place": F.row_number().over(window),
                "seen_first": F.first("system_update_time").over(window),
                "seen_next": F.lead("system_update_time").over(window),
            }
        )
        .filter("NOT goes_on")
        .select(
            *BIKE_KEY,
            F.coalesce(F.lag("seen_next").over(window), "seen_first").alias(
                "first_seen"
            ),
            F.col("system_update_time").alias("last_seen"),
            (F.col("place") - previous_end_row).cast("bigint").alias("snapshot_count"),
            *_get_value_columns(rows),
        )
    )


def snapshot_times(rows: DataFrame) -> DataFrame:
    """Return one row per system and snapshot time, with its `row_count`."""
    return rows.groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("row_count"))


def merge_new_snapshots(
    intervals: DataFrame, times: DataFrame, cutoffs: DataFrame, rows: DataFrame
) -> DataFrame:
    """Merge new snapshot `rows` into stored intervals. No row may precede its system's `seam`.

    Intervals are expanded from the `seam` cutoff onward and recompressed with the new rows.
    This extends open intervals and splits any that a late-arriving snapshot contradicts.
    """
    with_cutoffs = checkpoint_reliably(
        join_lookup(intervals, cutoffs, ["system_id"], ["bike_id"], "left")
    )
    is_reopened = is_true(F.col("last_seen") >= F.col("seam"))
    times_with_cutoffs = join_lookup(
        times, cutoffs, ["system_id"], ["system_update_time"]
    )
    reopened = compute_coverage(
        with_cutoffs.filter(is_reopened),
        times_with_cutoffs.filter("system_update_time >= seam"),
    )
    prefixes = reopened.stretches.filter("first_seen < seam").select(
        *BIKE_KEY,
        F.col("seam").alias("first_seen"),
        F.col("first_seen").alias("head_seen"),
        F.expr("snapshot_count - (last_seq - first_seq + 1)").alias("head_count"),
    )
    prefix_adjustments = {
        "first_seen": F.coalesce("head_seen", "first_seen"),
        "snapshot_count": F.col("snapshot_count") + F.zeroifnull("head_count"),
    }
    rebuilt = (
        unchanged_stretches(
            fill_missing_report_times(expand_intervals(reopened)).unionByName(rows)
        )
        .join(prefixes, [*BIKE_KEY, "first_seen"], "left")
        .withColumns(prefix_adjustments)
    )
    return (
        with_cutoffs.filter(~is_reopened)
        .drop("seam")
        .unionByName(rebuilt.select(*intervals.columns))
    )


def restored_rows(intervals: DataFrame, times: DataFrame) -> DataFrame:
    """Restore staging rows from archived intervals and snapshot times; see `expand_intervals`."""
    return expand_intervals(compute_coverage(intervals, times))


def compute_coverage(intervals: DataFrame, times: DataFrame) -> Coverage:
    """Find the snapshot times between each interval's `first_seen` and `last_seen`, inclusive.

    `snapshot_count` is ignored. Endpoints need not be in `times`, and duplicate times count once.
    """
    endpoints = intervals.select(
        "system_id", F.explode(F.array("first_seen", "last_seen")), F.lit(0)
    )
    running_window = so_far(
        Window.partitionBy("system_id").orderBy("system_update_time")
    )
    timeline = checkpoint_reliably(
        times.select(*SNAPSHOT_KEY, F.lit(1).alias("is_time"))
        .union(endpoints)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max("is_time").alias("is_time"))
        .withColumn("seq", F.sum("is_time").over(running_window))
    )
    for bound, seq_expr in {"first": "seq + 1 - is_time", "last": "seq"}.items():
        select_exprs = (
            f"system_update_time AS {bound}_seen",
            f"{seq_expr} AS {bound}_seq",
        )
        seq_lookup = timeline.selectExpr("system_id", *select_exprs)
        intervals = join_lookup(
            intervals, seq_lookup, ["system_id", f"{bound}_seen"], ["bike_id"]
        )
    return Coverage(intervals, timeline.filter("is_time = 1").drop("is_time"))


def expand_intervals(coverage: Coverage) -> DataFrame:
    """Expand intervals to one row per bike and snapshot, resolving overlaps by latest start time.

    The archive keeps only an interval's final `last_reported`, so it is null in the other rows.
    Overlaps are resolved and times looked up before the explode, so that the much larger output
    needs no sort, join or shuffle.
    """
    sorted_times = F.sort_array(F.collect_list(F.struct("seq", "system_update_time")))
    blocks = checkpoint_reliably(
        coverage.times.groupBy("system_id", _block("seq").alias("block")).agg(
            sorted_times["system_update_time"].alias("times")
        )
    )
    covered_times = F.posexplode(F.expr("slice(times, low + 1, high - low + 1)"))
    exploded = (
        join_lookup(
            _split_into_blocks(coverage.stretches),
            blocks,
            ["system_id", "block"],
            ["bike_id"],
        )
        .select("*", covered_times.alias("place", "system_update_time"))
        .filter("bit_get(overruled, low + place) = 0")
    )
    values = {column: F.col(column) for column in _get_value_columns(exploded)}
    if "last_reported" in values:
        values["last_reported"] = F.expr(
            "IF(system_update_time = last_seen, last_reported, NULL)"
        )
    return exploded.select(
        *STAGING.key, *(value.alias(name) for name, value in values.items())
    )


def fill_missing_report_times(rows: DataFrame) -> DataFrame:
    """Fill report times that the archive did not keep with the snapshot time."""
    if "last_reported" not in rows.columns:
        return rows
    return rows.withColumn(
        "last_reported", F.coalesce("last_reported", "system_update_time")
    )


def find_invalid_intervals(coverage: Coverage) -> DataFrame:
    """Return intervals that overlap another for the same bike or have a wrong `snapshot_count`."""
    window = bike_window("first_seen")
    overlaps = (F.max("last_seen").over(before(window)) >= F.col("first_seen")) | (
        F.lead("first_seen").over(window) <= F.col("last_seen")
    )
    covered_count = F.greatest(F.expr("last_seq - first_seq + 1"), F.lit(0)).alias(
        "covered_count"
    )
    return (
        coverage.stretches.select(*BIKE_KEY, *SPAN_COLUMNS, covered_count)
        .distinct()
        .withColumn("is_overlapping", is_true(overlaps))
        .filter("is_overlapping OR covered_count != snapshot_count")
    )


def _split_into_blocks(intervals: DataFrame) -> DataFrame:
    """Split each interval into one row per `block`, covering offsets `low` to `high` within it.

    `overruled` is a bitmask of the offsets superseded by a later or duplicate interval.
    """
    newer_intervals_window = before(
        Window.partitionBy(*BIKE_KEY, "block").orderBy(F.desc("first_seen"))
    )
    block_start = F.col("block") * _BLOCK_SIZE + 1
    offsets = {
        "low": F.greatest(F.col("first_seq") - block_start, F.lit(0)).cast("int"),
        "high": F.least(F.col("last_seq") - block_start, F.lit(_BLOCK_SIZE - 1)).cast(
            "int"
        ),
    }
    coverage_mask = F.expr(
        f"shiftleft(-1L, low) & shiftrightunsigned(-1L, {_BLOCK_SIZE - 1} - high)"
    )
    return (
        intervals.filter("first_seq <= last_seq")
        .repartition(*BIKE_KEY)
        .withColumn(
            "block", F.explode(F.sequence(_block("first_seq"), _block("last_seq")))
        )
        .withColumns(offsets)
        .withColumn(
            "overruled",
            F.zeroifnull(F.bit_or(coverage_mask).over(newer_intervals_window)),
        )
    )


def _block(seq_column: str) -> Column:
    return F.expr(f"({seq_column} - 1) DIV {_BLOCK_SIZE}")


def _get_value_columns(rows: DataFrame) -> list[str]:
    return [column for column in LISTING_TYPES if column in rows.columns]
