"""Bulk-load text rows into staging, accepting or rejecting each load atomically."""

from pyspark.sql import DataFrame

from spokewise.model import LOAD_ROWS, STAGING, Table
from spokewise.operators.loads import validate_loads, cast_load_rows
from spokewise.operators.skew import join_lookup
from spokewise.session import run_concurrently
from spokewise.sources.store import Store

LOAD_LOG = Table("load_log", {"load_id": "bigint", "reason": "string"})
QUARANTINED_LOADS = Table("quarantined_loads", {**LOAD_ROWS.types, "reason": "string"})
# The staging table plus each row's `load_id`, which is null for rows that were not bulk-loaded.
STAGING_BY_LOAD = Table(STAGING.name, {"load_id": "bigint", **STAGING.types})


def bulk_load(store: Store, load_rows: DataFrame) -> None:
    """Stage valid loads and quarantine the rest, skipping loads that were already processed."""
    with store.change() as change:
        if change.folders(LOAD_LOG):
            processed_loads = change.read(LOAD_LOG)
            load_rows = join_lookup(
                load_rows, processed_loads, ["load_id"], ["bike_id"], "left_anti"
            )
        log = change.append(LOAD_LOG, validate_loads(load_rows, change.read(STAGING)))
        validated = join_lookup(load_rows, log, ["load_id"], spread_by=["bike_id"])
        run_concurrently(
            store.spark,
            lambda: change.append(
                STAGING_BY_LOAD, cast_load_rows(validated.filter("reason IS NULL"))
            ),
            lambda: change.append(
                QUARANTINED_LOADS, validated.filter("reason IS NOT NULL")
            ),
        )
