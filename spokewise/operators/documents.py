"""Parse feed documents into typed staging rows, and report why a document fails validation.

Each document is validated within a single row. Feeds are polled faster than they change, so
documents are deduplicated before validation and joined back to their polls on `document_id`.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.columns import any_of, first_matching_label, is_true
from spokewise.functions.conversion import parse_as_type
from spokewise.model import STAGING
from spokewise.operators.payloads import (
    STANDARD_LIST_PATH,
    fields_of,
    holds_no_value,
    is_object,
    read_lists,
    read_payloads,
    scalar,
    unescape_text,
)
from spokewise.operators.skew import join_lookup
from spokewise.sources.scratch import checkpoint_reliably, materialize_to_parquet

VALID = "valid"

# The standard layout nests the two links in `rental_uris`, takes the snapshot time from the
# envelope, and has every other staging column as a field of the bike.
_LINK_FIELDS = {"rental_uri_android": "android", "rental_uri_ios": "ios"}
_PLAIN_FIELDS = [
    c for c in STAGING.columns if c not in (*_LINK_FIELDS, "system_update_time")
]
_TIME_COLUMNS = sorted(
    c for c, dtype in STAGING.types.items() if dtype == "timestamp_ntz"
)


@dataclass(frozen=True)
class ValidatedPolls:
    """Polls and their distinct documents, both with `document_id` and `verdict`.

    Attributes:
        polls: each poll without its payload, with `bike_count` and, if it is valid,
            `system_update_time` and `ttl`.
        documents: the `staging_rows` of valid documents, and the `payload` of invalid ones.
    """

    polls: DataFrame
    documents: DataFrame

    def with_payloads(self, invalid_polls: DataFrame) -> DataFrame:
        """Join invalid polls back to their raw payloads."""
        invalid = self.documents.filter(F.col("verdict") != VALID).select(
            "document_id", "payload"
        )
        return join_lookup(
            invalid_polls, invalid, ["document_id"], spread_by=["poll_id"]
        )

    def staging_rows(self, valid_polls: DataFrame) -> DataFrame:
        """Expand a materialized subset of valid polls to one row per bike, keeping poll columns."""
        listings = self.documents.select("document_id", "staging_rows")
        joined = join_lookup(
            listings, valid_polls, ["document_id"], spread_by=["document_id"]
        )
        return joined.select(*valid_polls.columns, F.inline("staging_rows"))


def flatten_documents(polls: DataFrame) -> DataFrame:
    """Return one typed row per listed bike, without validation; invalid values become null."""
    # An inner explode would make Spark parse every payload once more to filter out empty lists.
    return (
        read_payloads(polls)
        .select("*", F.posexplode_outer("bikes").alias("bike_index", "bike"))
        .filter("bike_index IS NOT NULL")
        .withColumn("record", _build_standard_record(F.col("bike")))
        .withColumn("texts", _extract_raw_fields(F.col("record"), _get_standard_field))
        .select("poll_id", "bike_index", *_cast_to_staging_types(F.col("texts")))
    )


def validate_polls(
    polls: DataFrame, list_paths: Column | None = None
) -> ValidatedPolls:
    """Validate each poll against the standard layout, ignoring its configuration.

    `list_paths` overrides the default location of the bike list; see `read_lists`.
    """

    def has_unknown_field(record: Column) -> Column:
        has_unknown_bike_field = _has_unknown_fields(
            F.map_keys(record.fields), [*_PLAIN_FIELDS, "rental_uris"]
        )
        return has_unknown_bike_field | _has_unknown_fields(
            F.map_keys(record.links), _LINK_FIELDS.values()
        )

    polls = _with_document_id(polls)
    documents = _read_bikes(_deduplicate_documents(polls), list_paths)
    documents = documents.withColumn(
        "records", F.transform("bikes", _build_standard_record)
    )
    checks = {"unknown_field": F.exists("records", has_unknown_field)}
    return _build_validated_polls(
        polls, _with_verdicts(documents, _get_standard_field, checks)
    )


def validate_configured_polls(
    polls: DataFrame, configs: DataFrame, depth: int, *, has_list_paths: bool = True
) -> ValidatedPolls:
    """Validate each poll against its configured layout; polls with no configuration are dropped.

    Nested fields are flattened to dotted names, up to `depth` levels below the bike, which must
    cover the deepest mapping. If no configuration has a `list_path`, pass `has_list_paths=False`
    for faster parsing.
    """

    def build_record(fields: Column) -> Column:
        names = F.transform(F.array_append(fields.key, "last_updated"), _map_field_name)
        raw_values = F.array_append(fields.value, F.col("last_updated_text"))
        return F.struct(names.alias("names"), raw_values.alias("texts"))

    polls = _with_document_id(polls, "config_name")
    deduplicated = _deduplicate_documents(polls, "config_name")
    configured = join_lookup(
        deduplicated, configs, ["config_name"], spread_by=["document_id"]
    )
    flat_bikes = F.transform(
        "bikes", lambda bike: _flatten_fields(bike, F.lit(""), depth)
    )
    list_paths = F.array(F.coalesce("list_path", F.lit(STANDARD_LIST_PATH)))
    documents = (
        _read_bikes(configured, list_paths if has_list_paths else None)
        .select("*", "name_mapping.source_field", "name_mapping.target_column")
        .withColumn("records", F.transform(flat_bikes, build_record))
    )
    time_columns = F.array_sort(F.array_distinct("timestamp_conversion"))
    checks = {
        "bad_configuration": ~time_columns.eqNullSafe(F.lit(_TIME_COLUMNS)),
        "unknown_field": F.exists(
            "records", lambda r: _has_unknown_fields(r.names, STAGING.columns)
        ),
        "repeated_field": F.exists("records", lambda r: _has_duplicates(r.names)),
    }
    return _build_validated_polls(
        polls, _with_verdicts(documents, _get_configured_field, checks)
    )


def build_envelope_checks(items_column: str) -> dict[str, Column]:
    """Return failure conditions, keyed by verdict, for a parsed document's header and item list."""
    is_incomplete = F.isnull("last_updated") | F.isnull("ttl") | F.isnull(items_column)
    return {
        "unreadable": ~F.col("is_readable"),
        "bad_envelope": is_incomplete
        | F.exists(items_column, lambda item: item.isNull()),
        "empty": F.array_size(items_column) == 0,
    }


def _read_bikes(polls: DataFrame, list_paths: Column | None) -> DataFrame:
    if list_paths is None:
        return read_payloads(polls).withColumn("list_path", F.lit(STANDARD_LIST_PATH))
    return read_lists(polls, list_paths).withColumnRenamed("items", "bikes")


def _build_standard_record(bike: Column) -> Column:
    return F.struct(bike.alias("fields"), fields_of(bike["rental_uris"]).alias("links"))


def _get_standard_field(record: Column, column: str) -> Column:
    if column in _LINK_FIELDS:
        return record.links[_LINK_FIELDS[column]]
    return (
        record.fields[column] if column in _PLAIN_FIELDS else F.col("last_updated_text")
    )


def _build_map_entry(key: Column, value: Column) -> Column:
    return F.struct(key.alias("key"), value.alias("value"))


def _flatten_fields(fields: Column, prefix: Column, depth: int) -> Column:
    """Flatten a map of fields, up to `depth` nested levels, into entries keyed by dotted path."""

    def build_path(entry: Column) -> Column:
        return F.concat(prefix, unescape_text(entry.key))

    def flatten_nested(entry: Column) -> Column:
        return _flatten_fields(
            fields_of(entry.value), F.concat(build_path(entry), F.lit(".")), depth - 1
        )

    entries = F.map_entries(fields)
    is_container = is_object if depth else holds_no_value
    values = F.filter(entries, lambda entry: ~is_true(is_container(entry.value)))
    values = F.transform(
        values, lambda entry: _build_map_entry(build_path(entry), entry.value)
    )
    if not depth:
        return values
    objects = F.filter(entries, lambda entry: is_object(entry.value))
    return F.concat(values, F.flatten(F.transform(objects, flatten_nested)))


def _map_field_name(path: Column) -> Column:
    position = F.array_position("source_field", path)
    return F.coalesce(F.get("target_column", position.cast("int") - 1), path)


def _get_configured_field(record: Column, column: str) -> Column:
    return F.get(record.texts, F.array_position(record.names, column).cast("int") - 1)


def _has_unknown_fields(names: Column, known_fields: Collection[str]) -> Column:
    return F.exists(names, lambda name: ~name.isin(*known_fields))


def _has_duplicates(values: Column) -> Column:
    return F.array_size(F.array_distinct(values)) < F.array_size(values)


def _extract_raw_fields(
    record: Column, get_field: Callable[[Column, str], Column]
) -> Column:
    return F.struct(
        *(get_field(record, column).alias(column) for column in STAGING.columns)
    )


def _cast_to_staging_types(raw_fields: Column) -> list[Column]:
    def cast_value(raw_value: Column, dtype: str) -> Column:
        return (
            scalar(raw_value)
            if dtype == "string"
            else parse_as_type(raw_value, dtype, posix_times=True)
        )

    return [
        cast_value(raw_fields[column], dtype).alias(column)
        for column, dtype in STAGING.types.items()
    ]


def _with_verdicts(
    documents: DataFrame,
    get_field: Callable[[Column, str], Column],
    layout_checks: Mapping[str, Column],
) -> DataFrame:
    """Parse each document's `records` into `staging_rows`; `verdict` is its first failed check."""

    def has_missing_value(row: Column) -> Column:
        return any_of(row[column].isNull() for column in STAGING.required)

    def is_non_scalar(value: Column) -> Column:
        return value.isNotNull() & scalar(value).isNull()

    def build_bike_key(row: Column) -> Column:
        # The length prefix distinguishes ('a', 'bc') from ('ab', 'c'). Use a string key because
        # Spark hashes strings to find duplicates, but would compare structs pairwise.
        return F.concat_ws(":", F.length(row.system_id), row.system_id, row.bike_id)

    checks = {
        **build_envelope_checks("bikes"),
        **layout_checks,
        "missing_value": F.exists("texts", has_missing_value),
        "bad_value": (
            F.exists("staging_rows", has_missing_value)
            | F.exists("texts.station_id", is_non_scalar)
        ),
        "duplicate_bike": _has_duplicates(F.transform("staging_rows", build_bike_key)),
    }
    return (
        documents.withColumn(
            "texts", F.transform("records", lambda r: _extract_raw_fields(r, get_field))
        )
        .withColumn(
            "staging_rows",
            F.transform(
                "texts",
                lambda raw_fields: F.struct(*_cast_to_staging_types(raw_fields)),
            ),
        )
        .withColumn("verdict", first_matching_label(checks, otherwise=VALID))
    )


def _with_document_id(polls: DataFrame, *extra_keys: str) -> DataFrame:
    digest = F.coalesce(F.sha2("payload", 256), F.lit("no payload"))
    return polls.withColumn("document_id", F.concat_ws(" ", digest, *extra_keys))


def _deduplicate_documents(polls: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate by digest, so that no payload is compared or hashed as a shuffle key."""
    return polls.select("document_id", "payload", *extra_keys).dropDuplicates(
        ["document_id"]
    )


def _build_validated_polls(
    polls: DataFrame, validated_documents: DataFrame
) -> ValidatedPolls:
    is_valid = F.col("verdict") == VALID
    has_list = ~F.col("verdict").isin("unreadable", "bad_envelope")
    # Materialize to Parquet so that column pruning skips the parsed rows in verdict lookups.
    documents = materialize_to_parquet(
        validated_documents.select(
            "document_id",
            "list_path",
            "verdict",
            F.when(has_list, F.array_size("bikes")).alias("bike_count"),
            F.when(is_valid, F.col("last_updated")).alias("system_update_time"),
            F.when(is_valid, F.col("ttl")).alias("ttl"),
            F.when(is_valid, F.col("staging_rows")).alias("staging_rows"),
            F.when(~is_valid, F.col("payload")).alias("payload"),
        )
    )
    verdicts = documents.drop("staging_rows", "payload")
    poll_metadata = polls.select(
        "poll_id", "feed_id", "config_name", "fetched_at", "document_id"
    )
    return ValidatedPolls(
        checkpoint_reliably(
            join_lookup(poll_metadata, verdicts, ["document_id"], spread_by=["poll_id"])
        ),
        documents,
    )
