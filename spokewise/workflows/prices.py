"""Ingest polled price lists, maintain the price history and use it to compute trip fares."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.model import (
    BIKE_KEY,
    PLAN_POLLS,
    PRICE_PERIODS,
    PRICING_PLANS,
    TRIP_FARES,
    Table,
)
from spokewise.operators import prices
from spokewise.operators.documents import VALID
from spokewise.operators.gate import classify_polls, advance_watermarks
from spokewise.session import run_concurrently
from spokewise.sources.days import upsert_by_day
from spokewise.sources.scratch import materialize_to_parquet
from spokewise.sources.store import Transaction
from spokewise.sources.tables import infer_table
from spokewise.workflows.feeds import filter_new_polls

PRICE_POLL_LOG = Table(
    "price_poll_log",
    {
        **{
            column: dtype
            for column, dtype in PLAN_POLLS.types.items()
            if column != "payload"
        },
        "verdict": "string",
        "decision": "string",
        "system_update_time": "timestamp_ntz",
        "row_count": "int",
    },
)
PRICE_WATERMARKS = Table(
    "price_marks", {"system_id": "string", "system_update_time": "timestamp_ntz"}
)
QUARANTINED_PRICE_POLLS = Table(
    "quarantined_price_polls", {**PLAN_POLLS.types, "verdict": "string"}
)

_OPEN, _CLOSED = "open", "closed"


def ingest_price_polls(
    change: Transaction,
    polls: DataFrame,
    list_paths: Column | None = None,
    target_table: str = PRICING_PLANS.name,
) -> tuple[DataFrame, DataFrame]:
    """Load new price lists from unprocessed polls and return their log entries and plans.

    Invalid lists are quarantined in full. Plans are read from each poll's `list_path` unless
    `list_paths` overrides it. Only the open periods of the price history are read and rewritten.
    """
    paths = F.array("list_path") if list_paths is None else list_paths
    validated = materialize_to_parquet(
        prices.validate_price_lists(
            filter_new_polls(change, PRICE_POLL_LOG, polls), paths
        )
    )
    watermarks = change.read(PRICE_WATERMARKS)
    poll_summaries = validated.withColumn("row_count", F.array_size("plans")).drop(
        "plans", "payload"
    )
    log = change.append(
        PRICE_POLL_LOG, classify_polls(poll_summaries, watermarks, "system_id")
    )

    def load_plans() -> DataFrame:
        accepted = validated.join(
            log.filter("decision = 'accepted'"), "poll_id", "left_semi"
        )
        table = replace(PRICING_PLANS, name=target_table)
        plans = change.append(table, accepted.select("*", F.inline("plans")))
        periods = prices.build_price_periods(plans, change.read(PRICE_PERIODS, _OPEN))
        change.clear(PRICE_PERIODS, _OPEN)
        partition = F.when(F.isnull("valid_to"), _OPEN).otherwise(_CLOSED)
        change.extend_parts(PRICE_PERIODS, periods, partition)
        return plans

    plans, _, _ = run_concurrently(
        change.spark,
        load_plans,
        lambda: change.append(
            QUARANTINED_PRICE_POLLS, validated.filter(F.col("verdict") != VALID)
        ),
        lambda: change.replace(
            PRICE_WATERMARKS, advance_watermarks(watermarks, log, "system_id")
        ),
    )
    return log, plans


def update_fares_and_revenue(change: Transaction, trips: DataFrame) -> None:
    """Upsert fares for closed trips and recompute revenue from all stored fares."""
    fares = prices.compute_fares(trips, change.read(PRICE_PERIODS))
    upsert_by_day(change, TRIP_FARES, fares, "start_time")

    def write_revenue(table_name: str, *group_keys: str) -> None:
        totals = prices.aggregate_revenue(change.read(TRIP_FARES), *group_keys)
        change.replace(infer_table(table_name, totals), totals)

    run_concurrently(
        change.spark,
        lambda: write_revenue("bike_revenue", *BIKE_KEY),
        lambda: write_revenue("system_revenue", "system_id"),
    )
