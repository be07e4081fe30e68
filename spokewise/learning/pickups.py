"""Predict whether a listed bike will be missing from its system's next snapshot."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import to_solar_time
from spokewise.functions.terms import is_low_battery
from spokewise.functions.windows import bike_window, so_far
from spokewise.learning.common import (
    Predictor,
    daily_waves,
    mean_squared_error,
    with_features,
)
from spokewise.model import STAGING
from spokewise.operators.timeline import (
    is_missing_from_next_snapshot,
    with_timeline_columns,
)
from spokewise.sources.scratch import checkpoint_reliably

# Point-in-time features. All have low cardinality, so examples can be aggregated into counts.
_FEATURE_COLUMNS = (
    "is_reserved",
    "is_disabled",
    "is_low",
    "at_station",
    "just_back",
    "rest",
    "sun_hour",
)


def build_examples(rows: DataFrame) -> DataFrame:
    """Return the features and the `is_gone` label for every row that has a later snapshot."""
    seq_window, seq = bike_window("seq"), F.col("seq")
    last_return_seq = F.max(F.when(seq > F.col("previous_seq") + 1, seq)).over(
        so_far(seq_window)
    )
    return (
        with_timeline_columns(rows)
        .withColumn("previous_seq", F.lag(seq).over(seq_window))
        .withColumn("next_seq", F.lead(seq).over(seq_window))
        .withColumn("back_since", F.zeroifnull(last_return_seq))
        .filter("seq < last_seq")
        .select(
            *STAGING.key,
            is_missing_from_next_snapshot(F.col("next_seq")).alias("is_gone"),
            "is_reserved",
            "is_disabled",
            is_low_battery().alias("is_low"),
            F.isnotnull("station_id").alias("at_station"),
            (seq == F.col("back_since")).alias("just_back"),
            F.floor(F.log2(seq - F.col("back_since") + 1)).alias("rest"),
            F.hour(to_solar_time("system_update_time", "lon")).alias("sun_hour"),
        )
    )


def train(training: DataFrame, model_dir: str) -> None:
    """Fit a logistic regression and save it to a new directory. Requires at least one example.

    Identical examples are aggregated into one weighted row to avoid a full scan per iteration.
    """
    label = F.col("is_gone").cast("double").alias("label")
    weighted_df = checkpoint_reliably(
        training.groupBy(*_FEATURE_COLUMNS, label).count()
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-4, tol=1e-4, family="binomial"
    )
    regression.fit(_with_pickup_features(weighted_df)).save(model_dir)


def predict(rows: DataFrame, model_dir: str) -> DataFrame:
    """Score examples with a saved model, adding the predicted `probability` of `is_gone`."""
    scored_df = LogisticRegressionModel.load(model_dir).transform(
        _with_pickup_features(rows)
    )
    return scored_df.select(
        *rows.columns, vector_to_array("probability")[1].alias("probability")
    )


def _with_pickup_features(rows: DataFrame) -> DataFrame:
    non_cyclic_cols = [column for column in _FEATURE_COLUMNS if column != "sun_hour"]
    return with_features(rows, [*non_cyclic_cols, *daily_waves(F.col("sun_hour"), 2)])


PREDICTOR = Predictor(
    train, predict, "is_gone", "probability", F.avg, mean_squared_error
)
