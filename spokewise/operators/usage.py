"""Usage metrics per system: daily and hourly totals, rankings, demand and peak concurrency."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import (
    DAY,
    HOUR,
    HOURS_PER_WEEK,
    MICROSECOND,
    to_utc_date,
    hour_of_week,
    period_index,
    period_start,
)
from spokewise.functions.columns import explode_rows, integer_divide
from spokewise.functions.terms import (
    sum_subtotals,
    is_closed,
    has_positive_duration,
    trip_totals,
)
from spokewise.functions.windows import before
from spokewise.model import BIKE_KEY
from spokewise.operators.skew import get_block_for_hot_keys, running_max_before
from spokewise.operators.statistics import compute_bike_totals
from spokewise.sources.scratch import checkpoint_reliably

_SUM_COLUMNS = ("total_seconds", "total_distance")


def daily_usage(trips: DataFrame) -> DataFrame:
    """Aggregate closed trips by system and start date."""
    return (
        trips.filter(is_closed())
        .groupBy("system_id", to_utc_date("start_time").alias("trip_date"))
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct("bike_id").alias("bike_count"),
            *trip_totals(),
        )
    )


def with_rollup_totals(daily: DataFrame, trips: DataFrame) -> DataFrame:
    """Add 'system', 'date' and 'all' rollup rows to the output of `daily_usage(trips)`.

    All metrics are summed from the daily rows, except distinct bike counts across dates. These are
    not additive, so they are recomputed from `trips`.
    """
    bike_counts = (
        trips.filter(is_closed())
        .groupBy("system_id")
        .agg(F.count_distinct("bike_id").alias("bike_count"))
    )
    additive_rows = daily.drop("bike_count").unionByName(
        bike_counts, allowMissingColumns=True
    )
    grouped_by_scope = {
        "system": additive_rows.groupBy("system_id"),
        "date": daily.groupBy("trip_date"),
        "all": additive_rows.groupBy(),
    }
    report = daily.select(F.lit("system_date").alias("report_scope"), "*")
    for scope, grouped in grouped_by_scope.items():
        sum_exprs = sum_subtotals("trip_count", "bike_count", *_SUM_COLUMNS)
        totals = grouped.agg(F.lit(scope).alias("report_scope"), *sum_exprs)
        report = report.unionByName(totals, allowMissingColumns=True)
    return report.fillna(0, ["trip_count", "bike_count"])


def compute_hourly_trailing_totals(
    trips: DataFrame, hour_window: int = 24
) -> DataFrame:
    """Compute each system's trailing-window totals as of every hour boundary.

    Each trip contributes to a range of hours. Trips with the same range are pre-aggregated before
    the ranges are exploded. To count distinct bikes, a trip adds to the bike count only once that
    bike's earlier trips have left the window.
    """
    epsilon = F.lit(MICROSECOND)
    hour_bounds = {
        "first_hour": period_index(F.greatest("start_time", "end_time") - epsilon, HOUR)
        + 1,
        "last_hour": period_index(F.col("start_time") - epsilon, HOUR) + hour_window,
    }
    ranges = running_max_before(
        trips.filter(is_closed())
        .withColumns(hour_bounds)
        .filter("first_hour <= last_hour"),
        keys=BIKE_KEY,
        block=get_block_for_hot_keys(trips, BIKE_KEY, F.col("first_hour")),
        order=["first_hour", "start_time"],
        counted_until=F.col("last_hour"),
    )
    adds_to_bike_count = F.col("hour") >= F.col("adds_bike_from")
    return (
        ranges.withColumn(
            "adds_bike_from", F.greatest("first_hour", F.col("counted_until") + 1)
        )
        .groupBy("system_id", *hour_bounds, "adds_bike_from")
        .agg(F.count("*").alias("trips"), *trip_totals())
        .withColumn("hour", F.explode(F.sequence(*hour_bounds)))
        .groupBy("system_id", "hour")
        .agg(
            period_start("hour", HOUR).alias("as_of"),
            F.sum("trips").alias("total_trip_count"),
            F.sum(F.when(adds_to_bike_count, F.col("trips"))).alias("bike_count"),
            *sum_subtotals(*_SUM_COLUMNS),
        )
        .drop("hour")
    )


def get_top_bikes(
    trips: DataFrame,
    now: datetime,
    hour_window: float = HOURS_PER_WEEK,
    top_n: int = 10,
) -> DataFrame:
    """Return each system's top N bikes by distance. Spark limits each task before the shuffle."""
    bike_totals = checkpoint_reliably(
        compute_bike_totals(trips, now, hour_window).filter(
            "total_distance IS NOT NULL"
        )
    )
    rank_window = Window.partitionBy("system_id").orderBy(
        F.round("total_distance", 3).desc(), "bike_id"
    )
    system_totals = bike_totals.groupBy("system_id").agg(
        F.sum("total_distance").alias("system_distance")
    )
    return (
        bike_totals.withColumn("list_position", F.row_number().over(rank_window))
        .filter(F.col("list_position") <= top_n)
        .join(system_totals, "system_id")
        .select(
            "system_id",
            "list_position",
            "bike_id",
            "total_distance",
            "total_trip_count",
            F.try_divide("total_distance", "system_distance").alias("distance_share"),
        )
    )


def aggregate_by_plan_and_type(trips: DataFrame, bikes: DataFrame) -> DataFrame:
    """Aggregate trips by system, pricing plan and vehicle type, pre-aggregating before the join."""
    system_trip_count = F.sum("trip_count").over(Window.partitionBy("system_id"))
    return (
        trips.filter(is_closed())
        .groupBy(*BIKE_KEY, "pricing_plan_id")
        .agg(F.count("*").alias("trip_count"), *trip_totals())
        .join(bikes.select(*BIKE_KEY, "vehicle_type_id"), [*BIKE_KEY], "left")
        .groupBy("system_id", "pricing_plan_id", "vehicle_type_id")
        .agg(*sum_subtotals("trip_count", *_SUM_COLUMNS))
        .withColumn("trip_share", F.col("trip_count") / system_trip_count)
    )


def fill_missing_hours_of_week(hourly: DataFrame) -> DataFrame:
    """Densify to all 168 `hour_of_week` values per system, with nulls in the added rows."""
    all_hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    hour_spine = (
        hourly.select("system_id").distinct().withColumn("hour_of_week", all_hours)
    )
    return hour_spine.join(hourly, ["system_id", "hour_of_week"], "left")


def compute_weekly_profile(trips: DataFrame) -> DataFrame:
    """Count trip starts per system and hour of week, with the mean per weekday occurrence."""
    hourly = trips.groupBy(
        "system_id", hour_of_week("start_time").alias("hour_of_week")
    ).agg(
        F.count("*").alias("trip_count"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    system_window = Window.partitionBy("system_id")
    first_day = to_utc_date(F.min("first_start").over(system_window))
    last_day = to_utc_date(F.max("last_start").over(system_window))
    weekday = integer_divide(F.col("hour_of_week"), 24).cast("int")
    first_occurrence = F.date_add(
        first_day, F.pmod(weekday - F.weekday(first_day), F.lit(7))
    )
    return (
        fill_missing_hours_of_week(hourly)
        .select(
            "system_id",
            (weekday + 1).alias("iso_weekday"),
            (F.col("hour_of_week") % 24).alias("hour_of_day"),
            F.zeroifnull("trip_count").alias("trip_count"),
            integer_divide(F.datediff(last_day, first_occurrence) + 7, 7).alias(
                "day_count"
            ),
        )
        .withColumn("mean_trips", F.try_divide("trip_count", "day_count"))
    )


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per system and day, and when it first occurs.

    The maximum running sum is computed within each system and hour, then offset by the trips
    already in progress. The offset needs only one row per hour, so no task has to sort all of a
    system's trips.
    """
    within_hour = Window.partitionBy("system_id", "hour").orderBy("time")
    preceding_hours = before(Window.partitionBy("system_id").orderBy("hour"))

    def get_first_peak_time(column_name: str) -> Column:
        return F.min(F.struct(-F.col(column_name), "time")).time

    return (
        _build_concurrency_deltas(trips.filter(has_positive_duration()))
        .withColumn("hour", period_index("time", HOUR))
        .withColumn("rise", F.sum("change").over(within_hour))
        .groupBy("system_id", "hour")
        .agg(
            F.max("rise").alias("rise"),
            get_first_peak_time("rise").alias("time"),
            *sum_subtotals("change"),
        )
        .withColumn(
            "under_way",
            F.col("rise") + F.zeroifnull(F.sum("change").over(preceding_hours)),
        )
        .filter("under_way > 0")
        .groupBy("system_id", to_utc_date("time").alias("trip_date"))
        .agg(
            F.max("under_way").alias("peak_trips"),
            get_first_peak_time("under_way").alias("peak_at"),
        )
    )


def _build_concurrency_deltas(trips: DataFrame) -> DataFrame:
    """Sum deltas: +1 per start, -1 per end, and 0 at midnights in a trip so each day has a row."""
    endpoint_deltas = explode_rows(
        ("time", "change"), ("start_time", F.lit(1)), ("end_time", F.lit(-1))
    )
    midnights = (
        trips.select(
            "system_id",
            (period_index("start_time", DAY) + 1).alias("first_day"),
            period_index("end_time", DAY).alias("last_day"),
        )
        .filter("first_day <= last_day")
        .distinct()
        .withColumn("day", F.explode(F.sequence("first_day", "last_day")))
        .select(
            "system_id",
            period_start("day", DAY).alias("time"),
            F.lit(0).alias("change"),
        )
    )
    deltas = trips.select("system_id", endpoint_deltas).unionByName(midnights)
    return deltas.groupBy("system_id", "time").agg(*sum_subtotals("change"))
