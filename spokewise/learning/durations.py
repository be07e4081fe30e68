"""Predict trip duration.

A linear regression models duration from distance, time of day and vehicle type. A per-system offset
is then added, mainly because start and end times are only known to that system's nearest snapshot.
"""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import to_solar_time
from spokewise.functions.columns import clamp
from spokewise.functions.terms import has_positive_duration, trip_km, trip_seconds
from spokewise.learning.common import (
    Predictor,
    daily_waves,
    mean_absolute_error,
    with_features,
)
from spokewise.model import BIKE_KEY, TRIPS
from spokewise.operators.skew import join_lookup
from spokewise.session import run_concurrently

MAX_SECONDS = 7200
MAX_KM = 50

_VEHICLE_SLOTS = 16
# Trip count at which a system's offset is shrunk by half.
_SHRINKAGE_PRIOR_TRIPS = 10


def build_examples(trips: DataFrame, bikes: DataFrame) -> DataFrame:
    """Return plausible closed trips with their model inputs and the `actual_seconds` label."""
    return (
        trips.filter(has_positive_duration())
        .join(bikes.select(*BIKE_KEY, "vehicle_type_id"), [*BIKE_KEY], "left")
        .select(
            *TRIPS.key,
            trip_seconds().alias("actual_seconds"),
            trip_km().alias("km"),
            F.hour(to_solar_time("start_time", "start_lon")).alias("sun_hour"),
            F.pmod(F.hash("vehicle_type_id"), F.lit(_VEHICLE_SLOTS)).alias(
                "vehicle_slot"
            ),
        )
        .filter((F.col("actual_seconds") <= MAX_SECONDS) & (F.col("km") < MAX_KM))
    )


def train(training: DataFrame, model_dir: str) -> None:
    """Fit the model and save it to a new directory. Requires at least one training example."""
    features_df = with_features(training, _build_features())
    model = LinearRegression(
        labelCol="actual_seconds", regParam=0.1, solver="normal"
    ).fit(features_df)
    shrinkage_factor = F.count("*") / (F.count("*") + _SHRINKAGE_PRIOR_TRIPS)
    offset = (
        _approx_median(F.col("actual_seconds") - F.col("prediction")) * shrinkage_factor
    )
    offsets = (
        model.transform(features_df).groupBy("system_id").agg(offset.alias("offset"))
    )
    run_concurrently(
        training.sparkSession,
        lambda: model.save(f"{model_dir}/pace"),
        lambda: offsets.write.parquet(f"{model_dir}/offsets"),
    )


def predict(rows: DataFrame, model_dir: str) -> DataFrame:
    """Add `predicted_seconds` to each example using a saved model."""
    model = LinearRegressionModel.load(f"{model_dir}/pace")
    offsets = rows.sparkSession.read.parquet(f"{model_dir}/offsets")
    predictions = model.transform(with_features(rows, _build_features())).drop(
        "features"
    )
    predicted_seconds = clamp(
        F.col("prediction") + F.zeroifnull("offset"), 1, MAX_SECONDS
    )
    return join_lookup(
        predictions, offsets, ["system_id"], spread_by=TRIPS.key, how="left"
    ).select(*rows.columns, predicted_seconds.alias("predicted_seconds"))


def _build_features() -> list[Column]:
    km = F.col("km")
    vehicle_bucket = F.col("vehicle_slot")
    km_by_vehicle = (
        F.when(vehicle_bucket == i, km).otherwise(0) for i in range(_VEHICLE_SLOTS)
    )
    return [km, F.sqrt(km), km == 0, *daily_waves(F.col("sun_hour"), 1), *km_by_vehicle]


def _approx_median(value: Column) -> Column:
    return F.approx_percentile(value, 0.5, 1000)


PREDICTOR = Predictor(
    train,
    predict,
    "actual_seconds",
    "predicted_seconds",
    _approx_median,
    mean_absolute_error,
)
