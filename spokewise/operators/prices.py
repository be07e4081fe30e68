"""Validate polled price lists, track each plan's price history and compute trip fares."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import MICROSECOND, MINUTE
from spokewise.functions.columns import (
    any_of,
    first_matching_label,
    is_true,
    integer_divide,
)
from spokewise.functions.conversion import to_int, to_number
from spokewise.functions.geo import has_gps_fix
from spokewise.functions.terms import is_closed, trip_km
from spokewise.functions.windows import so_far
from spokewise.model import PLAN_TERM_TYPES, PRICE_PERIODS, SNAPSHOT_KEY, TRIPS
from spokewise.operators.documents import VALID, build_envelope_checks
from spokewise.operators.payloads import parse_object_array, read_lists, scalar
from spokewise.operators.skew import join_lookup
from spokewise.operators.timeline import sentinel_snapshot_time, build_snapshot_timeline
from spokewise.sources.scratch import checkpoint_reliably

_PLAN_KEY = ("system_id", "plan_id")
_SEGMENT_BOUND_FIELDS = ("start", "end", "interval")
_SEGMENT_FIELD_BY_UNIT = {"minute": "per_min_pricing", "km": "per_km_pricing"}


def validate_price_lists(polls: DataFrame, list_paths: Column) -> DataFrame:
    """Add each poll's `verdict` and, if it is valid, its `system_update_time` and typed `plans`.

    Plans are looked up at `list_paths`, and `list_path` is set to the path that matched.
    """

    def cast_plan(plan: Column) -> Column:
        segments = (
            F.transform(_parse_segments(plan, name), _cast_segment).alias(name)
            for name in _SEGMENT_FIELD_BY_UNIT.values()
        )
        string_fields = (
            scalar(plan[name]).alias(name) for name in ("plan_id", "currency")
        )
        return F.struct(
            *string_fields, to_number(plan["price"]).alias("price"), *segments
        )

    def has_missing_value(plan: Column) -> Column:
        return any_of(plan[name].isNull() for name in ("plan_id", "currency", "price"))

    def has_invalid_segment(plan: Column) -> Column:
        segment_lists = (
            _parse_segments(plan, name) for name in _SEGMENT_FIELD_BY_UNIT.values()
        )
        return any_of(
            ~is_true(F.forall(segments, _is_valid_segment))
            for segments in segment_lists
        )

    checks = {
        **build_envelope_checks("items"),
        "missing_value": F.exists("items", has_missing_value),
        "bad_value": F.exists("plans", has_missing_value),
        "bad_segment": F.exists("items", has_invalid_segment),
        "duplicate_plan": F.array_size(F.array_distinct("plans.plan_id"))
        < F.array_size("plans"),
    }
    is_valid = F.col("verdict") == VALID
    return (
        read_lists(polls, list_paths)
        .withColumn("plans", F.transform("items", cast_plan))
        .withColumn("verdict", first_matching_label(checks, otherwise=VALID))
        .select(
            *polls.columns,
            "verdict",
            F.when(is_valid, F.col("last_updated")).alias("system_update_time"),
            F.when(is_valid, F.col("ttl")).alias("ttl"),
            F.when(is_valid, F.col("plans")).alias("plans"),
        )
    )


def _parse_segments(plan: Column, name: str) -> Column:
    """Parse an optional segment array into field maps; return null if the value is not an array."""
    return parse_object_array(F.coalesce(plan[name], F.lit("[]")))


def _cast_segment(fields: Column) -> Column:
    bounds = (
        to_int(fields[name]).alias(f"segment_{name}") for name in _SEGMENT_BOUND_FIELDS
    )
    return F.struct(*bounds, to_number(fields["rate"]).alias("rate"))


def _is_valid_segment(fields: Column) -> Column:
    has_valid_end = fields["end"].isNull() | to_int(fields["end"]).isNotNull()
    is_non_negative = (to_int(fields["start"]) >= 0) & (to_int(fields["interval"]) >= 0)
    return is_true(
        is_non_negative & has_valid_end & to_number(fields["rate"]).isNotNull()
    )


def build_price_periods(plans: DataFrame, open_periods: DataFrame) -> DataFrame:
    """Build SCD Type 2 price periods from the open periods and the plans of later price lists.

    A period continues while the system's consecutive price lists contain the plan with the same
    terms, and is closed by the first list that changes or omits it.
    """
    versions = plans.withColumn("valid_from", F.col("system_update_time")).unionByName(
        open_periods.withColumn("system_update_time", sentinel_snapshot_time()),
        allowMissingColumns=True,
    )
    window = Window.partitionBy(*_PLAN_KEY).orderBy("seq")
    terms = F.struct(*PLAN_TERM_TYPES)

    def is_same_period(offset: int) -> Column:
        is_consecutive = F.lead("seq", offset).over(window) == F.col("seq") + offset
        return is_true(is_consecutive & (F.lead(terms, offset).over(window) == terms))

    period_start = F.last(
        F.when(F.col("begins"), F.col("valid_from")), ignorenulls=True
    )
    return (
        join_lookup(
            versions,
            checkpoint_reliably(build_snapshot_timeline(versions)),
            SNAPSHOT_KEY,
            spread_by=["plan_id"],
        )
        .withColumns({"begins": ~is_same_period(-1), "ends": ~is_same_period(1)})
        .withColumn("valid_from", period_start.over(so_far(window)))
        .withColumn("valid_to", F.col("next_snapshot"))
        .filter("ends")
        .select(*PRICE_PERIODS.columns)
    )


def explode_charges(periods: DataFrame) -> DataFrame:
    """Explode each period into one row for its per-trip price and one row per segment."""

    def label_segments(unit: str, segments: Column | str) -> Column:
        label = F.lit(unit).alias("charge_unit")
        return F.transform(
            segments,
            lambda segment, i: F.struct(
                label, i.alias("segment_index"), segment.alias("terms")
            ),
        )

    null_bounds = (
        F.lit(None).cast("int").alias(f"segment_{name}")
        for name in _SEGMENT_BOUND_FIELDS
    )
    segments_by_unit = {
        "trip": F.array(F.struct(*null_bounds, F.col("price").alias("rate"))),
        **_SEGMENT_FIELD_BY_UNIT,
    }
    charges = F.inline(
        F.concat(
            *(
                label_segments(unit, segments)
                for unit, segments in segments_by_unit.items()
            )
        )
    )
    exploded = periods.select(*_PLAN_KEY, "valid_from", "valid_to", "currency", charges)
    return exploded.select("*", "terms.*").drop("terms")


def compute_fares(trips: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each closed trip's `status` and, if 'priced', its fare as of the trip's start time."""
    histories = periods.groupBy(
        "system_id", F.col("plan_id").alias("pricing_plan_id")
    ).agg(
        F.collect_list(F.struct("valid_from", "valid_to", *PLAN_TERM_TYPES)).alias(
            "history"
        )
    )
    start, plan = F.col("start_time"), F.col("plan")
    effective_periods = F.filter(
        "history", lambda p: (p.valid_from <= start) & ~is_true(p.valid_to <= start)
    )
    has_valid_endpoints = has_gps_fix("start_lat", "start_lon") & has_gps_fix(
        "end_lat", "end_lon"
    )
    unpriced_reasons = {
        "no_plan": plan.isNull(),
        "not_forward": F.col("end_time") <= start,
        "no_position": (F.array_size(plan.per_km_pricing) > 0) & ~has_valid_endpoints,
    }
    billable_minutes = (
        integer_divide(F.col("end_time") - start - F.lit(MICROSECOND), F.lit(MINUTE))
        + 1
    )
    time_charge = _compute_segment_charges(plan.per_min_pricing, billable_minutes)
    distance_charge = _compute_segment_charges(plan.per_km_pricing, F.ceil(trip_km()))
    is_priced = F.col("status") == "priced"
    join_keys = ["system_id", "pricing_plan_id"]
    return (
        join_lookup(
            trips.filter(is_closed()),
            checkpoint_reliably(histories),
            join_keys,
            TRIPS.key,
            "left",
        )
        .withColumn("plan", F.get(effective_periods, 0))
        .withColumn(
            "status", first_matching_label(unpriced_reasons, otherwise="priced")
        )
        .select(
            *TRIPS.key,
            "pricing_plan_id",
            "status",
            F.when(is_priced, plan.currency).alias("currency"),
            F.when(is_priced, plan.price + time_charge + distance_charge).alias("fare"),
        )
    )


def _compute_segment_charges(segments: Column, billable_units: Column) -> Column:
    """Sum each segment's rate once per interval started before the segment or the trip ends."""

    def add_charge(total: Column, segment: Column) -> Column:
        span = F.least(billable_units, segment.segment_end) - segment.segment_start
        interval = segment.segment_interval
        charge_count = (
            F.when(span <= 0, 0)
            .when(interval == 0, 1)
            .otherwise(integer_divide(span - 1, interval) + 1)
        )
        return total + charge_count * segment.rate

    return F.aggregate(segments, F.lit(0.0), add_charge)


def aggregate_revenue(trip_fares: DataFrame, *keys: str) -> DataFrame:
    """Count priced trips and sum their fares, grouped by `keys` and currency."""
    totals = F.count("*").alias("trip_count"), F.sum("fare").alias("revenue")
    return (
        trip_fares.filter("status = 'priced'").groupBy(*keys, "currency").agg(*totals)
    )
