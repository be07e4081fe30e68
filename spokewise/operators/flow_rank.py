"""Long-run bike distribution: PageRank on each system's graph of trips between cells.

A bike follows a trip with probability `DAMPING_FACTOR`, and otherwise teleports to a random cell.
Teleportation is uniform, so the stationary distribution is proportional to the solution of
`score = 1 + DAMPING_FACTOR * incoming scores`, and no iteration needs a system-wide total.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.columns import explode_rows
from spokewise.functions.terms import sum_subtotals
from spokewise.operators.flows import CELL_KEY, ROUTE, origin_share, route_counts
from spokewise.operators.skew import join_lookup, split_by_key_size
from spokewise.sources.scratch import checkpoint_reliably, materialize_to_parquet

DAMPING_FACTOR = 0.85

_SHARES_SCHEMA = "system_id string, cell_y bigint, cell_x bigint, long_run_share double"
_STEPS_PER_CHECKPOINT = 6
# The iterations between two checkpoints reduce any error to this fraction. That bounds the L1 error
# of a system's shares in terms of the change in its scores over those iterations.
_CONTRACTION_FACTOR = DAMPING_FACTOR**_STEPS_PER_CHECKPOINT
_ERROR_BOUND_FACTOR = 2 * _CONTRACTION_FACTOR / (1 - _CONTRACTION_FACTOR)
# Floating-point error alone can keep the scores changing by nearly this much.
_MIN_TOLERANCE = 1e-12


def compute_stationary_distribution(
    trips: DataFrame, tolerance: float = 1e-10, max_routes_per_task: int = 500_000
) -> DataFrame:
    """Compute each cell's share of its system's bikes in the stationary distribution.

    A system with at most `max_routes_per_task` routes is solved in a single task. Larger systems
    are iterated with joins, until the L1 error of their shares is at most `tolerance`.
    """
    if not _MIN_TOLERANCE <= tolerance < 1:
        raise ValueError(f"the tolerance must be at least {_MIN_TOLERANCE} and below 1")
    iterations = math.ceil(math.log(tolerance) / math.log(DAMPING_FACTOR))
    small_systems, large_systems = split_by_key_size(
        route_counts(trips), "system_id", max_routes_per_task, ROUTE
    )

    def run_pagerank(routes: pd.DataFrame) -> pd.DataFrame:
        return _iterate_in_task(routes, iterations)

    shares = small_systems.groupBy("system_id").applyInPandas(
        run_pagerank, _SHARES_SCHEMA
    )
    return (
        shares
        if large_systems is None
        else shares.union(_iterate_with_joins(large_systems, tolerance))
    )


def _iterate_in_task(routes: pd.DataFrame, iterations: int) -> pd.DataFrame:
    endpoints = np.concatenate([routes[["from_y", "from_x"]], routes[["to_y", "to_x"]]])
    cells, codes = np.unique(endpoints, axis=0, return_inverse=True)
    origin, destination = codes.reshape(2, -1)
    counts = routes["trip_count"].to_numpy()
    transition_prob = DAMPING_FACTOR * counts / np.bincount(origin, counts)[origin]
    score = np.ones(len(cells))
    for _ in range(iterations):
        score = 1 + np.bincount(
            destination, score[origin] * transition_prob, len(cells)
        )
    shares = pd.DataFrame(cells, columns=["cell_y", "cell_x"])
    return shares.assign(
        system_id=routes["system_id"].iat[0], long_run_share=score / score.sum()
    )


def _iterate_with_joins(routes: DataFrame, tolerance: float) -> DataFrame:
    # A zero-probability self-loop keeps cells with no incoming trips in the iteration.
    targets = explode_rows(
        ("y", "x", "chance"),
        ("to_y", "to_x", "share"),
        ("cell_y", "cell_x", F.lit(0.0)),
    )
    edges = checkpoint_reliably(
        routes.withColumn("share", origin_share() * DAMPING_FACTOR)
        .withColumnsRenamed({"from_y": "cell_y", "from_x": "cell_x"})
        .select(*CELL_KEY, targets)
        .groupBy(*CELL_KEY, "y", "x")
        .agg(*sum_subtotals("chance"))
    )
    origin_columns = ("cell_y", "cell_x", "chance")
    endpoints = edges.select(
        "system_id",
        explode_rows(origin_columns, origin_columns, ("y", "x", F.lit(0.0))),
    )
    teleport_probs = endpoints.groupBy(*CELL_KEY).agg(
        (1 - F.sum("chance")).alias("jump")
    )
    cells = teleport_probs.withColumns({"score": F.lit(1.0), "move": F.lit(math.inf)})
    score = F.col("score")
    while True:
        cells = materialize_to_parquet(cells)
        totals = checkpoint_reliably(
            cells.groupBy("system_id").agg(
                F.sum(score).alias("total"),
                F.avg(score * F.col("jump")).alias("jumps_per_cell"),
                (_ERROR_BOUND_FACTOR * F.sum("move") / F.sum(score)).alias("error"),
            )
        )
        cells = join_lookup(
            cells, totals, ["system_id"], spread_by=["cell_y", "cell_x"]
        )
        if totals.where(F.col("error") > tolerance).isEmpty():
            return cells.select(
                *CELL_KEY, (score / F.col("total")).alias("long_run_share")
            )
        # At the fixed point, the teleport mass averages 1 per cell. Rescaling to match removes
        # the slowest-decaying error term.
        cells = _advanced(
            cells.withColumn("score", score / F.col("jumps_per_cell")), edges
        )


def _advanced(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """Iterate each cell's `score` to the next checkpoint, with its absolute change as `move`."""
    scores = cells.select(*CELL_KEY, "score")
    for _ in range(_STEPS_PER_CHECKPOINT):
        scores = (
            edges.join(scores, [*CELL_KEY])
            .groupBy(
                "system_id", F.col("y").alias("cell_y"), F.col("x").alias("cell_x")
            )
            .agg((1 + F.sum(F.col("score") * F.col("chance"))).alias("score"))
        )
    previous_scores = cells.select(*CELL_KEY, "jump", F.col("score").alias("earlier"))
    delta = F.abs(F.col("score") - F.col("earlier"))
    return scores.join(previous_scores, [*CELL_KEY]).select(
        *CELL_KEY, "jump", "score", delta.alias("move")
    )
