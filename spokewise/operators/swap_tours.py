"""Van tour planning for battery swaps."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.geo import (
    has_gps_fix,
    hilbert_index,
    distance_meters,
    pairwise_distance_meters,
)
from spokewise.functions.terms import is_low_battery
from spokewise.functions.windows import so_far, with_unbounded_frame
from spokewise.operators.skew import with_position_in_group
from spokewise.sources.scratch import checkpoint_reliably

_VAN_KEY = ("system_id", "van")
_TOUR_KEY = (*_VAN_KEY, "first_turn")
_STOP_COLUMNS = ("bike_id", "lat", "lon", "current_range_meters")
_MIN_IMPROVEMENT_METERS = 0.01


def plan_swap_tours(
    bikes: DataFrame, batteries_per_van: int = 12, max_leg_meters: float = 10_000
) -> DataFrame:
    """Assign every free bike with a low battery and a GPS fix to exactly one tour.

    Bikes are assigned to vans in Hilbert curve order, which keeps a van's stops close together
    in a system of any size. Each van's route is then optimized independently, and a new tour starts
    wherever a leg would exceed `max_leg_meters`. `leg_meters` is the straight-line distance from
    the previous stop, and `tour_meters` is the sum of a tour's legs.
    """
    eligible_bikes = bikes.where(
        F.col("is_free") & is_low_battery() & has_gps_fix("lat", "lon")
    )
    indexed_bikes = eligible_bikes.select(
        "system_id", *_STOP_COLUMNS, hilbert_index("lat", "lon").alias("curve")
    )
    stop_order_udf = F.pandas_udf(_compute_stop_orders, "array<int>")
    van_window = Window.partitionBy(*_VAN_KEY).orderBy("turn")
    tour_window = Window.partitionBy(*_TOUR_KEY).orderBy("turn")
    leg_meters = distance_meters("lat_before", "lon_before", "lat", "lon")
    tour_start = F.max(F.when(F.isnull("leg_meters"), F.col("turn"))).over(
        so_far(van_window)
    )
    stops = checkpoint_reliably(
        with_position_in_group(indexed_bikes, "system_id", ["curve", "bike_id"])
        .withColumn("van", F.ceil(F.col("list_position") / batteries_per_van))
        .groupBy(*_VAN_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("list_position", *_STOP_COLUMNS))
            ).alias("stops")
        )
        .select(
            "*",
            F.posexplode(stop_order_udf("stops.lat", "stops.lon")).alias(
                "turn", "place"
            ),
        )
        .withColumn("stop", F.get("stops", "place"))
        .select(*_VAN_KEY, "turn", *(f"stop.{column}" for column in _STOP_COLUMNS))
        .withColumns(
            {f"{name}_before": F.lag(name).over(van_window) for name in ("lat", "lon")}
        )
        .withColumn("leg_meters", F.when(leg_meters <= max_leg_meters, leg_meters))
        .withColumn("first_turn", tour_start)
    )
    first_stops = stops.where("turn = first_turn").select(*_TOUR_KEY)
    tours = with_position_in_group(first_stops, "system_id", _TOUR_KEY[1:])
    return stops.join(tours, [*_TOUR_KEY]).select(
        "system_id",
        F.col("list_position").alias("tour_number"),
        F.row_number().over(tour_window).alias("stop_number"),
        *_STOP_COLUMNS,
        F.zeroifnull("leg_meters").alias("leg_meters"),
        F.zeroifnull(F.sum("leg_meters").over(with_unbounded_frame(tour_window))).alias(
            "tour_meters"
        ),
    )


def _compute_stop_orders(lats: pd.Series, lons: pd.Series) -> pd.Series:
    tours = (
        np.column_stack(coordinates).astype(float) for coordinates in zip(lats, lons)
    )
    return pd.Series(
        [_solve_two_opt(pairwise_distance_meters(stops, stops)) for stops in tours]
    )


def _solve_two_opt(distances: np.ndarray) -> np.ndarray:
    """Order the stops with 2-opt, reversing segments until no reversal shortens the path."""
    # Add a dummy stop 0 at zero distance from all others so the path can start and end anywhere.
    distances = np.pad(distances, (1, 0))
    order = np.arange(len(distances))
    while True:
        successors = np.roll(order, -1)
        legs = distances[order, successors]
        gain = (
            legs[:, None]
            + legs
            - distances[np.ix_(order, order)]
            - distances[np.ix_(successors, successors)]
        )
        first, last = np.unravel_index(np.triu(gain, 2).argmax(), gain.shape)
        if last < first + 2 or gain[first, last] < _MIN_IMPROVEMENT_METERS:
            return order[1:] - 1
        order[first + 1 : last + 1] = order[first + 1 : last + 1][::-1]
