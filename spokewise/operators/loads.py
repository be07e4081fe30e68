"""Validate flattened string rows against the staging table's type, not-null and key constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import timestamp_literal
from spokewise.functions.columns import any_of, explode_rows, first_matching_label
from spokewise.functions.conversion import parse_as_type
from spokewise.model import LISTING_TYPES, SNAPSHOT_KEY, STAGING
from spokewise.operators.gate import parse_delivered_rows
from spokewise.operators.skew import join_lookup
from spokewise.sources.scratch import checkpoint_reliably


def cast_load_rows(load_rows: DataFrame) -> DataFrame:
    """Cast load rows to the staging schema; values that fail to cast become null."""
    return load_rows.withColumns(
        {column: _cast_to_staging_type(column) for column in STAGING.columns}
    )


def count_column_violations(load_rows: DataFrame) -> DataFrame:
    """Count invalid values per load, column and violation type, with the minimum as an example."""
    conditions = {
        column: _cast_to_staging_type(column).isNull() for column in STAGING.required
    }
    checks = explode_rows(
        ("column_name", "text", "is_refused"),
        *(
            (F.lit(column), column, is_invalid)
            for column, is_invalid in conditions.items()
        ),
    )
    return (
        load_rows.filter(any_of(conditions.values()))
        .select("load_id", checks)
        .filter("is_refused")
        .withColumn("violation", F.when(F.isnull("text"), "null").otherwise("type"))
        .groupBy("load_id", "column_name", "violation")
        .agg(F.count("*").alias("row_count"), F.min("text").alias("example_value"))
    )


def find_duplicate_keys(load_rows: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the keys of pending rows that are duplicated or already staged.

    A `version_count` of 1 indicates a harmless exact duplicate; more means the rows conflict.
    """
    keyed_rows = parse_delivered_rows(load_rows).filter("bike_id IS NOT NULL")
    counts = keyed_rows.groupBy(*STAGING.key).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("load_id").alias("load_count"),
        F.count_distinct(F.struct(*LISTING_TYPES)).alias("version_count"),
    )
    staged_keys = _get_staged_keys(staged, keyed_rows).withColumn(
        "already_staged", F.lit(True)
    )
    return (
        counts.join(staged_keys, [*STAGING.key], "left")
        .fillna({"already_staged": False})
        .filter("row_count > 1 OR already_staged")
    )


def validate_loads(load_rows: DataFrame, staged: DataFrame) -> DataFrame:
    """Return one row per load with the `reason` for rejecting the whole load, or null if accepted.

    A load is invalid if it contains a 'null_value', a 'bad_value' or a 'repeated_key'. A valid load
    is still rejected if a key is 'already_staged' or 'in_earlier_load'. Only valid loads count
    towards key conflicts, so a failed attempt never blocks its retry.
    """
    has_null = any_of(map(F.isnull, STAGING.required))
    keys = checkpoint_reliably(
        cast_load_rows(load_rows.withColumn("came_with_null", has_null))
        .groupBy("load_id", *STAGING.key)
        .agg(
            F.bool_or("came_with_null").alias("null_value"),
            F.bool_or(has_null).alias("bad_value"),
            (F.count("*") > 1).alias("repeated_key"),
        )
    )
    checks = {
        reason: F.bool_or(reason)
        for reason in ("null_value", "bad_value", "repeated_key")
    }
    loads = checkpoint_reliably(
        keys.groupBy("load_id").agg(first_matching_label(checks).alias("reason"))
    )
    invalid_loads = loads.filter("reason IS NOT NULL")
    incoming_keys = join_lookup(
        keys, invalid_loads, ["load_id"], spread_by=["bike_id"], how="left_anti"
    )
    return (
        loads.unionByName(
            _find_key_conflicts(incoming_keys.select("load_id", *STAGING.key), staged)
        )
        .groupBy("load_id")
        .agg(F.min("reason").alias("reason"))
    )


def _find_key_conflicts(incoming_keys: DataFrame, staged: DataFrame) -> DataFrame:
    """Find loads with a key that is already staged or appears in a load with a smaller id."""
    conflicting_keys = checkpoint_reliably(
        incoming_keys.unionByName(
            _get_staged_keys(staged, incoming_keys), allowMissingColumns=True
        )
        .groupBy(*STAGING.key)
        .agg(
            F.count("*").alias("holders"),
            F.bool_or(F.isnull("load_id")).alias("is_staged"),
            F.min("load_id").alias("first_load_id"),
        )
        .filter("holders > 1")
    )
    reasons = {
        "already_staged": F.col("is_staged"),
        "in_earlier_load": F.col("load_id") > F.col("first_load_id"),
    }
    return (
        join_lookup(incoming_keys, conflicting_keys, STAGING.key, spread_by=["load_id"])
        .select("load_id", first_matching_label(reasons).alias("reason"))
        .filter("reason IS NOT NULL")
    )


def _cast_to_staging_type(column: str) -> Column:
    return parse_as_type(column, STAGING.types[column])


def _get_staged_keys(staged: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return staged keys only for the snapshots in `incoming`, as loads touch very few of them."""
    snapshots = checkpoint_reliably(incoming.select(*SNAPSHOT_KEY).distinct())
    time = F.col("system_update_time")
    min_time, max_time = snapshots.agg(F.min(time), F.max(time)).first()
    in_range = (
        time.between(timestamp_literal(min_time), timestamp_literal(max_time))
        if min_time
        else F.lit(False)
    )
    keys = staged.filter(in_range).select(*STAGING.key)
    return join_lookup(
        keys, snapshots, SNAPSHOT_KEY, spread_by=["bike_id"], how="left_semi"
    )
