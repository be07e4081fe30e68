"""Filter a stream to the snapshots that are newer than their system's high-water mark."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokewise.model import LOAD_ROWS, Table
from spokewise.operators.gate import (
    DELIVERY_KEY,
    parse_delivered_rows,
    classify_deliveries,
    advance_watermarks,
)
from spokewise.operators.skew import join_lookup
from spokewise.session import run_concurrently
from spokewise.sources.store import Transaction
from spokewise.streaming.runner import StreamTarget

NEW_ROWS = Table(
    "new_load_rows", {**LOAD_ROWS.types, "system_update_time": "timestamp_ntz"}
)
DELIVERY_LOG = Table(
    "delivery_log",
    {
        **{column: NEW_ROWS.types[column] for column in DELIVERY_KEY},
        "decision": "string",
        "row_count": "bigint",
        "lag_seconds": "double",
    },
)
_WATERMARKS = Table(
    "delivery_marks", {"system_id": "string", "system_update_time": "timestamp_ntz"}
)


def gate_loads(load_rows: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Log a decision per delivery in `delivery_log`, and append the new ones to `new_load_rows`."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        watermarks_df = txn.read(_WATERMARKS)
        log_df = txn.append(DELIVERY_LOG, classify_deliveries(batch_df, watermarks_df))
        new_deliveries_df = log_df.filter("decision = 'new'")
        new_rows_df = join_lookup(
            batch_df,
            new_deliveries_df,
            DELIVERY_KEY,
            spread_by=["bike_id"],
            how="left_semi",
        )
        run_concurrently(
            txn.spark,
            lambda: txn.append(NEW_ROWS, new_rows_df),
            lambda: txn.replace(
                _WATERMARKS, advance_watermarks(watermarks_df, log_df, "system_id")
            ),
        )

    return target.start(parse_delivered_rows(load_rows), process_batch)
