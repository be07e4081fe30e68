"""Merge any number of snapshots into the bikes and trips tables in one pass.

Applied sequentially, each snapshot updates its system as follows:

* A listed bike is upserted with the listed values and marked free. If it was away, its trip with
  the latest start time is closed at the listed time and position.
* A free bike that is not listed is marked away, and starts a trip at its last reported time and
  position. This overwrites any trip of that bike with the same start time.

Bikes are independent, so the full history can be derived from each bike's own rows: the stored
state is prepended as an extra snapshot, and every gap in the sequence numbers is an absence. The
query plan is the same for one snapshot or years of them, and is partitioned by bike, not by system.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.columns import explode_rows, first_matching_label, is_true
from spokewise.functions.windows import bike_window, so_far, with_unbounded_frame
from spokewise.model import BIKE_KEY, BIKES, LISTING_TYPES, TRIPS
from spokewise.operators.skew import join_lookup
from spokewise.operators.timeline import (
    PUBLICATION_ORDER,
    sentinel_snapshot_time,
    is_missing_from_next_snapshot,
    build_snapshot_timeline,
)
from spokewise.sources.scratch import checkpoint_reliably

# Trip columns set on departure and on return, mapped to their source columns in the listing.
_TRIP_START_MAPPING = {
    "start_lat": "lat",
    "start_lon": "lon",
    "pricing_plan_id": "pricing_plan_id",
}
_TRIP_END_MAPPING = {"end_time": "last_reported", "end_lat": "lat", "end_lon": "lon"}


def build_merge_timeline(
    rows: DataFrame, bikes: DataFrame, order: Sequence[str] = PUBLICATION_ORDER
) -> DataFrame:
    """Build the timeline of `rows`, preceded by one snapshot for each system's stored bikes."""
    return checkpoint_reliably(
        build_snapshot_timeline(_union_with_stored_state(rows, bikes, order), order)
    )


def turning_points(
    rows: DataFrame,
    bikes: DataFrame,
    order: Sequence[str] = PUBLICATION_ORDER,
    timeline: DataFrame | None = None,
) -> DataFrame:
    """Return each bike's transitions: the stored or listed rows that determine its state and trips.

    A row is kept if it is the bike's first, if the bike `returns` in it or `leaves` after it, or
    if it `is_latest`. The latest row holds the bike's final `is_free` and `free_state_start`.
    Pass `timeline` to reuse the result of `build_merge_timeline`.
    """
    if timeline is None:
        timeline = build_merge_timeline(rows, bikes, order)
    history = _union_with_stored_state(rows, bikes, order)
    desc_window = bike_window(F.desc("seq"))
    seq = F.col("seq")
    previous_seq = F.col("previous_seq")
    is_current = seq == F.col("last_seq")
    latest_spell_start = F.first(
        F.when(F.col("starts_spell"), F.col("earliest_from_here")), True
    )
    return (
        join_lookup(history, timeline, ["system_id", *order], spread_by=["bike_id"])
        .withColumns(
            {
                "next_seq": F.lag("seq").over(desc_window),
                "previous_seq": F.lead("seq").over(desc_window),
                "was_free": F.lead("is_free").over(desc_window),
                "earliest_from_here": F.min("free_state_start").over(
                    so_far(desc_window)
                ),
            }
        )
        .withColumns(
            {
                "starts_spell": ~previous_seq.eqNullSafe(seq - 1),
                "returns": is_true(~F.col("was_free") | (previous_seq < seq - 1)),
                "leaves": F.col("is_free")
                & is_missing_from_next_snapshot(F.col("next_seq")),
                "is_latest": F.isnull("next_seq"),
            }
        )
        .filter("starts_spell OR returns OR leaves OR is_latest")
        .select(
            *BIKE_KEY,
            *LISTING_TYPES,
            (F.col("is_free") & is_current).alias("is_free"),
            F.when(
                is_current, latest_spell_start.over(with_unbounded_frame(desc_window))
            ).alias("free_state_start"),
            "seq",
            F.col(order[0]).alias("snapshot"),
            "next_snapshot",
            (F.col("is_listed") & previous_seq.isNull()).alias("is_new"),
            "returns",
            "leaves",
            "is_latest",
        )
    )


def _union_with_stored_state(
    rows: DataFrame, bikes: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Union the listed rows with the stored bikes, as a sentinel snapshot that sorts first."""
    time_column, *tie_breakers = order
    stored = bikes.select(
        "*",
        sentinel_snapshot_time().alias(time_column),
        *(F.lit(0).alias(column) for column in tie_breakers),
        F.lit(False).alias("is_listed"),
    )
    listed = rows.select(
        *order,
        *BIKE_KEY,
        *LISTING_TYPES,
        F.lit(True).alias("is_free"),
        F.col("last_reported").alias("free_state_start"),
        F.lit(True).alias("is_listed"),
    )
    return listed.unionByName(stored)


def merge_bikes(transitions: DataFrame) -> DataFrame:
    """Return the updated bikes table, given the output of `turning_points`."""
    return transitions.filter("is_latest").select(*BIKES.columns)


def merge_trips(transitions: DataFrame, trips: DataFrame) -> DataFrame:
    """Upsert the departures and returns in `transitions` into `trips`.

    `trips` must contain at least each bike's latest trip; its extra columns are passed through.
    Stored trips, departures and returns form one sequence of writes per bike. A return updates the
    trip with the latest start time so far, and the last write to each trip wins, so bike clocks
    that freeze or run backwards need no special handling.
    """
    extra_columns = [column for column in trips.columns if column not in TRIPS.types]
    stored = trips.select(
        *TRIPS.key,
        *extra_columns,
        F.lit(0).alias("step"),
        F.struct(*_TRIP_START_MAPPING).alias("origin"),
        F.struct(*_TRIP_END_MAPPING).alias("ending"),
    )
    step, null = F.col("seq") * 2, F.lit(None)
    trip_events = explode_rows(
        ("step", "start_time", "origin", "ending"),
        (
            F.when(F.col("returns"), step),
            null,
            null,
            _build_renamed_struct(_TRIP_END_MAPPING),
        ),
        (
            F.when(F.col("leaves"), step + 1),
            "last_reported",
            _build_renamed_struct(_TRIP_START_MAPPING),
            null,
        ),
    )
    updates = transitions.select(*BIKE_KEY, trip_events).filter("step IS NOT NULL")
    latest_start = F.max("start_time").over(so_far(bike_window("step")))
    return (
        stored.unionByName(updates, allowMissingColumns=True)
        .withColumn("start_time", F.coalesce("start_time", latest_start))
        .filter("start_time IS NOT NULL")
        .groupBy(*TRIPS.key)
        .agg(
            F.max_by("origin", F.when(F.isnotnull("origin"), F.col("step"))).alias(
                "origin"
            ),
            F.max_by("ending", "step").alias("ending"),
            *(F.max(column).alias(column) for column in extra_columns),
        )
        .select("*", "origin.*", "ending.*")
        .select(*TRIPS.columns, *extra_columns)
    )


def extract_closed_trips(transitions: DataFrame) -> DataFrame:
    """Build a trip per return from the bike's previous row; unlike stored trips, it is immutable."""
    start = _build_renamed_struct(
        {"start_time": "last_reported", **_TRIP_START_MAPPING}
    )
    return (
        transitions.withColumn("start", F.lag(start).over(bike_window("seq")))
        .withColumn("ending", _build_renamed_struct(_TRIP_END_MAPPING))
        .filter("returns")
        .select(*BIKE_KEY, F.col("snapshot").alias("closed_at"), "start.*", "ending.*")
    )


def build_bike_change_feed(transitions: DataFrame) -> DataFrame:
    """Build a change feed of the bikes that are 'new', 'returned' or 'vanished' per snapshot."""
    changes = explode_rows(
        ("system_update_time", "change_kind"),
        (
            "snapshot",
            first_matching_label(
                {"new": F.col("is_new"), "returned": F.col("returns")}
            ),
        ),
        ("next_snapshot", F.when(F.col("leaves"), "vanished")),
    )
    return (
        transitions.select("*", changes)
        .filter("change_kind IS NOT NULL")
        .select(
            "system_update_time",
            *BIKE_KEY,
            "change_kind",
            "lat",
            "lon",
            "last_reported",
        )
    )


def _build_renamed_struct(mapping: dict[str, str]) -> Column:
    return F.struct(*(F.col(source).alias(name) for name, source in mapping.items()))
