"""Estimate the battery range consumed per straight-line kilometre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.history import absences


def fit_range_consumption(df: DataFrame, max_km: float = 50) -> DataFrame:
    """Fit a linear regression of range lost (m) on distance moved (km) for each vehicle type.

    A slope of 1300 suggests that riders travel 1.3 km per kilometre of straight-line distance.
    """
    distance_km = F.col("moved_meters") / 1000
    range_drop = F.col("range_drop")
    distance_varies, drop_varies = (
        F.min(col) < F.max(col) for col in (distance_km, range_drop)
    )
    return (
        absences(df, F.col("vehicle_type_id"))
        .filter((range_drop > 0) & (distance_km > 0) & (distance_km < max_km))
        .groupBy("vehicle_type_id")
        .agg(
            F.count("*").alias("observation_count"),
            F.when(distance_varies, F.regr_slope(range_drop, distance_km)).alias(
                "slope"
            ),
            F.when(distance_varies, F.regr_intercept(range_drop, distance_km)).alias(
                "intercept"
            ),
            F.when(
                distance_varies & drop_varies, F.regr_r2(range_drop, distance_km)
            ).alias("r_squared"),
        )
    )
