"""Plan van moves that rebalance bikes between cells, as one transportation problem per system.

The solver is an auction algorithm. Each system's cells are partitioned along a space-filling curve
into markets of bounded size, and every deficit cell has a price. In each iteration, unassigned
bikes bid in the market with the lowest distance plus price, and each market is cleared exactly in
its own task. A market rejects bikes only once it costs them a `margin` more than another market.

For any prices, the optimality gap of a complete plan is at most the total that its bikes pay above
their cheapest options. A system has converged when this bound is within tolerance. Until then its
margin is reduced, which lowers the maximum that any bike can overpay.
"""

import itertools
from collections.abc import Iterator
from datetime import datetime
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import timestamp_literal
from spokewise.functions.columns import explode_rows
from spokewise.functions.geo import (
    CELLS_PER_DEGREE,
    cell_centre,
    hilbert_index,
    km,
    pairwise_distance_meters,
)
from spokewise.functions.terms import sum_subtotals
from spokewise.operators.flows import ROUTE, routed
from spokewise.operators.skew import (
    join_lookup,
    repartition_across_cores,
    with_position_in_group,
)
from spokewise.operators.transport import Market
from spokewise.sources.scratch import checkpoint_reliably, materialize_to_parquet

_MARKET_KEY = ["system_id", "market"]
_SENDER = ["from_y", "from_x"]
_RECEIVER = ["to_y", "to_x"]
# A lot is an assigned move, unassigned bikes (null receiver), or spare capacity (null sender).
_LOTS_SCHEMA = (
    "system_id string, market bigint, from_y bigint, from_x bigint, to_y bigint, to_x bigint,"
    " bike_count bigint, meters double, price double, margin double, was_full boolean"
)
_QUOTES_SCHEMA = (
    "system_id string, market long, from_y long, from_x long, seller long, total double"
)
# Prices propagate between markets by about one margin per iteration. If a system has had no complete
# plan after many iterations, its spare capacity is far away, so the margin grows until it has one.
_INITIAL_MARGIN_METERS = 4000.0
_PATIENT_PASSES = 40
_MARGIN_GROWTH = 1.25
_MARGIN_CUT = 2
_MAX_DISTANCES_IN_MEMORY = 2**22


def compute_surpluses(trips: DataFrame, since: datetime) -> DataFrame:
    """Return arrivals minus departures per system and cell (`y`, `x`), omitting balanced cells."""
    deltas = explode_rows(
        ("y", "x", "surplus"),
        ("to_y", "to_x", F.lit(1)),
        ("from_y", "from_x", F.lit(-1)),
    )
    recent_trips = routed(trips.where(F.col("start_time") > timestamp_literal(since)))
    by_cell = recent_trips.select("system_id", deltas).groupBy("system_id", "y", "x")
    return by_cell.agg(*sum_subtotals("surplus")).where("surplus != 0")


def plan_moves(
    cells: DataFrame, max_cells_per_task: int = 3000, max_cost_ratio: float = 1.5
) -> DataFrame:
    """Plan moves from surplus cells to deficit cells that balance every cell.

    Each system's surpluses must sum to 0. Regardless of size, its bike-kilometres are guaranteed to
    be at most `max_cost_ratio` times the optimum. A single-market system is solved optimally in one
    iteration.
    """
    if max_cost_ratio <= 1:
        raise ValueError("max_cost_ratio must be greater than 1")
    lots = _with_quotes(_build_initial_lots(cells, max_cells_per_task))
    converged_plans = []
    for iteration in itertools.count():
        margin_growth = 1.0 if iteration < _PATIENT_PASSES else _MARGIN_GROWTH
        bids = repartition_across_cores(_place_bids(lots), *_MARKET_KEY).groupBy(
            *_MARKET_KEY
        )
        lots = checkpoint_reliably(
            _with_quotes(bids.applyInPandas(_clear_market, _LOTS_SCHEMA))
        )
        convergence = checkpoint_reliably(
            _check_convergence(lots, max_cost_ratio, margin_growth)
        )
        lots = join_lookup(
            lots.drop("margin", "was_full"), convergence, ["system_id"], ["market"]
        )
        converged_count, system_count = convergence.agg(
            F.count_if("is_done"), F.count("*")
        ).first()
        if converged_count or not system_count:
            converged_plans.append(
                lots.where("is_done").select("system_id", *ROUTE, "bike_count")
            )
        if converged_count == system_count:
            return reduce(DataFrame.union, converged_plans).withColumn(
                "km", km(*map(cell_centre, ROUTE))
            )
        lots = lots.where("NOT is_done")


def _build_initial_lots(cells: DataFrame, max_cells: int) -> DataFrame:
    indexed_cells = cells.withColumn(
        "curve", hilbert_index(cell_centre("y"), cell_centre("x"))
    )
    has_surplus = F.col("surplus") > 0
    return with_position_in_group(
        indexed_cells, "system_id", ["curve", "y", "x"]
    ).select(
        "system_id",
        F.ceil(F.col("list_position") / max_cells).alias("market"),
        *(F.when(has_surplus, F.col(axis)).alias(f"from_{axis}") for axis in "yx"),
        *(F.when(~has_surplus, F.col(axis)).alias(f"to_{axis}") for axis in "yx"),
        F.abs("surplus").alias("bike_count"),
        F.lit(0.0).alias("price"),
        F.lit(_INITIAL_MARGIN_METERS).alias("margin"),
        F.lit(False).alias("was_full"),
    )


def _with_quotes(lots: DataFrame) -> DataFrame:
    """Add `quotes`: the sender's minimum `total` cost in each of its two cheapest markets."""
    # A checkpoint would retain the size estimate, which each iteration's joins would multiply.
    lots = materialize_to_parquet(lots)
    markets = lots.groupBy(*_MARKET_KEY).agg(
        F.collect_set(F.when(F.isnotnull("from_y"), F.array(*_SENDER))).alias(
            "senders"
        ),
        F.collect_set(F.when(F.isnotnull("to_y"), F.array(*_RECEIVER, "price"))).alias(
            "offers"
        ),
    )
    sellers = markets.select("system_id", F.col("market").alias("seller"), "offers")
    market_pairs = markets.drop("offers").join(sellers, "system_id")
    market_pairs = market_pairs.where("size(senders) > 0 AND size(offers) > 0")
    sorted_quotes = F.sort_array(F.collect_list(F.struct("total", "seller")))
    quotes = (
        repartition_across_cores(market_pairs, *_MARKET_KEY, "seller")
        .mapInPandas(_compute_min_total_costs, _QUOTES_SCHEMA)
        .groupBy(*_MARKET_KEY, *_SENDER)
        .agg(F.slice(sorted_quotes, 1, 2).alias("quotes"))
    )
    return lots.join(quotes, [*_MARKET_KEY, *_SENDER], "left")


def _place_bids(lots: DataFrame) -> DataFrame:
    """Route unassigned bikes to their cheapest market; add the best other quote as `elsewhere`."""
    best = F.get("quotes", 0)
    second_best = F.get("quotes", 1)
    market = F.coalesce(F.when(F.isnull("to_y"), best.seller), "market")
    alternative_cost = F.when(best.seller == market, second_best.total).otherwise(
        best.total
    )
    return lots.withColumns({"market": market, "elsewhere": alternative_cost}).drop(
        "quotes"
    )


def _check_convergence(
    lots: DataFrame, max_cost_ratio: float, margin_growth: float
) -> DataFrame:
    """Return each system's `is_done` flag and its margin for the next iteration."""
    bike_count = F.col("bike_count")
    unassigned, spare_capacity = (
        F.sum(bike_count * F.isnull(column).cast("int"))
        for column in ("to_y", "from_y")
    )
    unbalanced_error = F.raise_error(
        F.concat(F.lit("the surpluses do not add up to 0 in "), "system_id")
    )
    is_complete = F.when(unassigned == spare_capacity, unassigned == 0).otherwise(
        unbalanced_error
    )
    cost = F.sum(bike_count * F.col("meters"))
    lower_bound = F.sum(bike_count * (F.get("quotes", 0).total - F.col("price")))
    margin_factor = (
        F.when(is_complete, 1 / _MARGIN_CUT)
        .when(F.max("was_full"), 1.0)
        .otherwise(margin_growth)
    )
    return lots.groupBy("system_id").agg(
        (is_complete & (cost <= max_cost_ratio * lower_bound + 1e-6)).alias("is_done"),
        (F.max("margin") * margin_factor).alias("margin"),
        (is_complete | F.max("was_full")).alias("was_full"),
    )


def _get_cell_centres(cells: np.ndarray) -> np.ndarray:
    return (cells + 0.5) / CELLS_PER_DEGREE


def _compute_min_total_costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pair in (pair for batch in batches for pair in batch.itertuples()):
        senders = np.stack(pair.senders)
        offers = np.stack(pair.offers)
        for chunk in np.array_split(
            senders, 1 + len(senders) * len(offers) // _MAX_DISTANCES_IN_MEMORY
        ):
            total_costs = (
                pairwise_distance_meters(
                    _get_cell_centres(chunk), _get_cell_centres(offers[:, :2])
                )
                + offers[:, 2]
            )
            keys = {
                "system_id": pair.system_id,
                "market": pair.market,
                "seller": pair.seller,
            }
            yield pd.DataFrame(chunk, columns=_SENDER).assign(
                **keys, total=total_costs.min(axis=1)
            )


def _clear_market(lots: pd.DataFrame) -> pd.DataFrame:
    """Assign or reject one market's unassigned bikes and return its updated lots."""
    # Sort so that ties are broken deterministically across task attempts.
    lots = lots.sort_values([*ROUTE], ignore_index=True)
    has_sender = lots["from_y"].notna()
    has_receiver = lots["to_y"].notna()
    senders, sender_indices = np.unique(
        lots.loc[has_sender, _SENDER], axis=0, return_inverse=True
    )
    offers, offer_indices = np.unique(
        lots.loc[has_receiver, [*_RECEIVER, "price"]], axis=0, return_inverse=True
    )
    lots["sender"] = lots["receiver"] = -1
    lots.loc[has_sender, "sender"], lots.loc[has_receiver, "receiver"] = (
        sender_indices,
        offer_indices,
    )
    # A dummy receiver with unlimited capacity represents all other markets.
    dummy_receiver = len(offers)
    cost_limits = np.zeros(len(senders))
    cost_limits[sender_indices] = (lots["elsewhere"] + lots["margin"])[
        has_sender
    ].fillna(1e15)

    @lru_cache(_MAX_DISTANCES_IN_MEMORY // (dummy_receiver + 1))
    def get_costs(sender: int) -> np.ndarray:
        distances = pairwise_distance_meters(
            _get_cell_centres(senders[[sender]]), _get_cell_centres(offers[:, :2])
        )
        return np.append(distances, cost_limits[sender])

    capacity = np.append(np.zeros(dummy_receiver, np.int64), 2**62)
    market = Market(get_costs, np.append(offers[:, 2], 0.0), capacity)
    unassigned = []
    for sender, receiver, count in zip(
        lots["sender"], lots["receiver"], lots["bike_count"]
    ):
        if sender < 0:
            market.room[receiver] += count
        elif receiver < 0:
            unassigned.append((sender, count))
        elif (
            get_costs(sender)[receiver] + market.price[receiver]
            <= cost_limits[sender] + 1e-9
        ):
            market.held[receiver][sender] += count
        else:
            market.room[receiver] += count
            unassigned.append((sender, count))
    for sender, count in unassigned:
        market.place(sender, count)

    destinations = [*offers[:, :2], (None, None)]
    rows = []
    for receiver, (destination, price) in enumerate(zip(destinations, market.price)):
        for sender, count in market.held[receiver].items():
            rows.append(
                (
                    *senders[sender],
                    *destination,
                    count,
                    get_costs(sender)[receiver],
                    price,
                )
            )
        if market.room[receiver] and receiver != dummy_receiver:
            rows.append((None, None, *destination, market.room[receiver], 0.0, price))
    constant_columns = {
        name: lots[name].iat[0] for name in (*_MARKET_KEY, "margin", "was_full")
    }
    return pd.DataFrame(rows, columns=[*ROUTE, "bike_count", "meters", "price"]).assign(
        **constant_columns
    )
