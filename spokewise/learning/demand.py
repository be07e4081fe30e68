"""Forecast trip starts per system and hour.

Hourly counts are small and noisy, so the forecast starts from a system's overall mean and applies
seasonal adjustments by hour of day, then by workday or weekend hour, then by hour of week. Each
adjustment is a gamma-Poisson update, which shrinks sparse counts towards the previous estimate.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import (
    HOUR,
    HOURS_PER_WEEK,
    WEEK,
    hour_of_week,
    timestamp_literal,
)
from spokewise.operators.usage import fill_missing_hours_of_week

# Each level's partition columns and prior strength (the trip count at which data gets 50% weight).
_SEASONALITY_LEVELS = (
    (["hour_of_day"], 2),
    (["hour_of_day", "is_workday"], 8),
    (["hour_of_week"], 40),
)


def forecast_week(
    trips: DataFrame, week_start: datetime, training_weeks: int = 2
) -> DataFrame:
    """Return hourly `predicted_trips` for a week, trained only on the preceding weeks.

    `week_start` must be on an hour boundary. The output also includes `actual_trips` and
    `baseline`, the system's hourly mean over the training period.
    """
    forecast_start = timestamp_literal(week_start)
    trip_start = F.col("start_time")
    counts = (
        trips.filter(
            trip_start >= timestamp_literal(week_start - training_weeks * WEEK)
        )
        .filter(trip_start < timestamp_literal(week_start + WEEK))
        .groupBy("system_id", hour_of_week(trip_start).alias("hour_of_week"))
        .agg(
            F.count_if(trip_start < forecast_start).alias("seen_trips"),
            F.count_if(trip_start >= forecast_start).alias("actual_trips"),
        )
    )
    hour_offset = F.pmod(
        F.col("hour_of_week") - hour_of_week(forecast_start), F.lit(HOURS_PER_WEEK)
    )
    system_mean = (
        F.avg("seen_trips").over(Window.partitionBy("system_id")) / training_weeks
    )
    forecast_df = (
        fill_missing_hours_of_week(counts)
        .fillna(0)
        .withColumn("baseline", system_mean)
        .filter("baseline > 0")
        .withColumn("predicted_trips", F.col("baseline"))
        .withColumn("hour_start", forecast_start + hour_offset * F.lit(HOUR))
        .withColumn("hour_of_day", F.hour("hour_start"))
        .withColumn("is_workday", F.weekday("hour_start") < 5)
    )
    for partition_columns, prior_trips in _SEASONALITY_LEVELS:
        window = Window.partitionBy("system_id", *partition_columns)
        expected_trips = F.sum("predicted_trips").over(window) * training_weeks
        factor = (F.sum("seen_trips").over(window) + prior_trips) / (
            expected_trips + prior_trips
        )
        forecast_df = forecast_df.withColumn(
            "predicted_trips", F.col("predicted_trips") * factor
        )
    return forecast_df.select(
        "system_id", "hour_start", "actual_trips", "predicted_trips", "baseline"
    )
