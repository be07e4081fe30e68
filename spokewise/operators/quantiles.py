"""Exact and approximate quantiles of trip duration and distance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import to_utc_date
from spokewise.functions.columns import explode_rows, integer_divide
from spokewise.functions.terms import has_positive_duration, trip_km, trip_seconds
from spokewise.functions.windows import so_far, with_unbounded_frame
from spokewise.operators.skew import join_lookup, running_sum
from spokewise.sources.scratch import checkpoint_reliably

PERCENTS = (50, 90, 99)

_MEASURES = {"seconds": trip_seconds, "km": trip_km}
_BUCKET_KEY = ("system_id", "measure_name", "band")
_BUCKETS_PER_DOUBLING = 8
_BLOCKS_PER_BUCKET = 256
# The sketch's relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 2000


def compute_exact_percentiles(trips: DataFrame) -> DataFrame:
    """Compute interpolated percentiles per system without sorting all its trips in one task.

    A histogram locates the bucket that contains each target rank. Only the values in those few
    buckets are then sorted, in many small blocks.
    """
    bucketed = _unpivot_measures(trips).withColumn(
        "band", _log_bucket(_BUCKETS_PER_DOUBLING)
    )
    target_ranks = checkpoint_reliably(
        _locate_percentile_ranks(bucketed.groupBy(*_BUCKET_KEY).count())
    )
    candidates = join_lookup(
        bucketed, target_ranks, _BUCKET_KEY, spread_by=["start_time"], how="left_semi"
    )
    ranked = running_sum(
        candidates.groupBy(*_BUCKET_KEY, "value").count(),
        keys=_BUCKET_KEY,
        block=_log_bucket(_BUCKETS_PER_DOUBLING * _BLOCKS_PER_BUCKET),
        order=["value"],
        up_to=F.col("count"),
    )

    def interpolate_percentile(measure: str, percent: int) -> Column:
        is_target = (F.col("measure_name") == measure) & (F.col("percent") == percent)
        weighted_value = F.when(is_target, F.col("value") * F.col("weight"))
        return F.sum(weighted_value).alias(f"{measure}_p{percent}")

    return (
        ranked.join(target_ranks, [*_BUCKET_KEY])
        .filter("rank_in_band >= up_to - count AND rank_in_band < up_to")
        .groupBy("system_id")
        .agg(
            F.max("value_count").alias("trip_count"),
            *(
                interpolate_percentile(measure, percent)
                for measure in _MEASURES
                for percent in PERCENTS
            ),
        )
    )


def estimate_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate quantiles across all systems, per start date and overall, with mergeable sketches."""
    probabilities = [percent / 100 for percent in PERCENTS]
    daily_keys = ["measure_name", "trip_date"]
    return (
        _unpivot_measures(trips)
        .withColumn("trip_date", to_utc_date("start_time"))
        .groupingSets([daily_keys, ["measure_name"]], *daily_keys)
        .agg(
            F.count("*").alias("value_count"),
            F.lit(list(PERCENTS)).alias("quantile_pct"),
            F.approx_percentile("value", probabilities, _SKETCH_ACCURACY).alias(
                "estimate"
            ),
        )
        .select(
            *daily_keys,
            "value_count",
            F.inline(F.arrays_zip("quantile_pct", "estimate")),
        )
        .select(*daily_keys, "quantile_pct", "value_count", "estimate")
    )


def _unpivot_measures(trips: DataFrame) -> DataFrame:
    values = ((F.lit(name), measure()) for name, measure in _MEASURES.items())
    return (
        trips.filter(has_positive_duration())
        .select(
            "system_id", "start_time", explode_rows(("measure_name", "value"), *values)
        )
        .filter("value IS NOT NULL")
    )


def _log_bucket(buckets_per_doubling: int) -> Column:
    """Return a bucket index that is non-decreasing in `value`, with equal widths on a log scale."""
    return F.floor(F.log2(F.col("value") + 1e-6) * buckets_per_doubling)


def _locate_percentile_ranks(histogram: DataFrame) -> DataFrame:
    """Return the two ranks around each percentile, with their buckets and interpolation weights."""
    bucket_window = Window.partitionBy("system_id", "measure_name").orderBy("band")
    scaled_rank = (F.col("value_count") - 1) * F.col("percent")
    lower = integer_divide(scaled_rank, 100)
    fraction = scaled_rank % 100 / 100
    return (
        histogram.withColumn(
            "value_count", F.sum("count").over(with_unbounded_frame(bucket_window))
        )
        .withColumn(
            "below_band", F.sum("count").over(so_far(bucket_window)) - F.col("count")
        )
        .withColumn("percent", F.explode(F.lit(list(PERCENTS))))
        .select(
            "*",
            explode_rows(
                ("rank", "weight"), (lower, 1 - fraction), (lower + 1, fraction)
            ),
        )
        .withColumn("rank_in_band", F.col("rank") - F.col("below_band"))
        .filter("weight > 0 AND rank_in_band >= 0 AND rank_in_band < count")
        .select(*_BUCKET_KEY, "value_count", "percent", "rank_in_band", "weight")
    )
