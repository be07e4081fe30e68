"""Parse polled JSON payloads into an envelope and one map of string fields per bike.

Every value is read as a string, because a feed may quote its numbers, and because one bad value
must not hide the others. This requires two preprocessing steps:

* Spark returns nested objects and arrays as JSON text, which could be mistaken for a string that
  starts with a bracket. Such strings get an escape prefix, which `scalar` strips.
* Spark normalizes numbers, which would turn the id 1.50 into '1.5'. Such numbers are quoted.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.columns import any_of, first_matching_label
from spokewise.functions.conversion import to_int, parse_posix_timestamp

STANDARD_LIST_PATH = "data.bikes"

_FIELD_MAP_TYPE = "map<string, string>"
_HEADER_FIELDS_DDL = "last_updated: string, ttl: string"
FEED_SCHEMA = (
    f"struct<{_HEADER_FIELDS_DDL}, data: struct<bikes: array<{_FIELD_MAP_TYPE}>>>"
)
_GENERIC_ENVELOPE_SCHEMA = f"struct<{_HEADER_FIELDS_DDL}, data: string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_ESCAPE_PREFIX = "~"
# Matches an opening quote followed by a bracket or the escape prefix, literal or Unicode-escaped.
_AMBIGUOUS_STRING_START = r'"(?=[\[{~]|\\u00(?i:5b|7b|7e))(?<!\\")'
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
# Captures all text through the opening quote of the next string field value, then the rest of it.
_NEXT_STRING_FIELD = (
    rf'\G((?:[^":]++|"{_REST_OF_STRING}|:(?!\s*+"))*+:\s*+")({_REST_OF_STRING})'
)
# Matches a numeric field that Spark may normalize: negative zero, or a number that has a trailing
# zero or an exponent, or is very small, large or long.
_RESPELLED_NUMBER = r":\s*+(?=[-\d])(?:-0[^.]|-?(?:\d++\.\d+0\b|[\d.]++[eE]|0\.000|\d{8,}+\.|[\d.]{16}))"
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Captures all text up to the next number outside a string, then that number.
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_REST_OF_STRING})*+)({_JSON_NUMBER})(?=\s*+[,\]}}])'
# End-of-document sentinel, random so that no payload can contain it.
_END_TOKEN = uuid4().hex


def read_envelopes(polls: DataFrame) -> DataFrame:
    """Add the typed `last_updated` and `ttl` of each payload, without materializing its bikes."""
    text = _quote_numbers(F.col("payload"))
    return _with_parsed_json(
        polls, "envelope", text, f"struct<{_HEADER_FIELDS_DDL}>"
    ).select(
        *polls.columns,
        parse_posix_timestamp("envelope.last_updated").alias("last_updated"),
        to_int("envelope.ttl").alias("ttl"),
    )


def read_payloads(polls: DataFrame, *, keep_json_types: bool = False) -> DataFrame:
    """Parse each `payload` and add the following columns.

    * `is_readable`: whether the payload is a well-formed JSON object.
    * `last_updated`, `ttl`: typed, or null. `last_updated_text` holds the raw `last_updated`.
    * `bikes`: a map of string fields per item of `data.bikes`, or null for an item that is not an
      object. The column is null if there is no such array.

    Payloads that match the feed schema are parsed once. The rest are parsed level by level.
    `keep_json_types` escapes all string field values but no field names, as `json_type` requires.
    """
    text = F.col("text")
    matches_schema = F.isnotnull("regular.data.bikes")
    if keep_json_types:
        escaped = F.regexp_replace(
            "payload", _NEXT_STRING_FIELD, f"$1{_ESCAPE_PREFIX}$2"
        )
        prepared = polls.withColumn("text", escaped)
    else:
        prepared = polls.withColumn("text", _quote_numbers(F.col("payload")))
        prepared = prepared.withColumn("text", _escape_ambiguous_strings(text))
    parsed = _with_parsed_json(prepared, "regular", text, FEED_SCHEMA)
    parsed = _with_parsed_json(
        parsed, "odd", F.when(~matches_schema, text), _GENERIC_ENVELOPE_SCHEMA
    )

    def get_header(field: str) -> Column:
        return F.when(matches_schema, F.col(f"regular.{field}")).otherwise(
            F.col(f"odd.{field}")
        )

    fallback_bikes = parse_object_array(fields_of(F.col("odd.data"))["bikes"])
    return parsed.select(
        *polls.columns,
        (matches_schema | F.isnotnull("odd")).alias("is_readable"),
        get_header("last_updated").alias("last_updated_text"),
        parse_posix_timestamp(get_header("last_updated")).alias("last_updated"),
        to_int(get_header("ttl")).alias("ttl"),
        F.coalesce("regular.data.bikes", fallback_bikes).alias("bikes"),
    )


def read_lists(polls: DataFrame, list_paths: Column) -> DataFrame:
    """Parse documents of any kind like `read_payloads`, adding their list as `items`.

    `list_paths` is an array of dot-separated field paths. The first that resolves to a non-null
    value is used, and is added as `list_path`.
    """

    def resolve_path(path: Column) -> Column:
        names = F.transform(F.split(path, r"\."), _escape_field_name)
        nested_names = F.slice(names, 2, F.array_size(names))
        root = F.col("envelope")[F.get(names, 0)]
        value = F.aggregate(
            nested_names, root, lambda parent, name: fields_of(parent)[name]
        )
        return F.struct(path.alias("path"), value.alias("value"))

    prepared = polls.withColumn("text", _quote_numbers(F.col("payload")))
    prepared = prepared.withColumn("text", _escape_ambiguous_strings(F.col("text")))
    matches = F.filter(
        F.transform(list_paths, resolve_path), lambda entry: entry.value.isNotNull()
    )
    return (
        _with_parsed_json(prepared, "envelope", F.col("text"), _FIELD_MAP_TYPE)
        .withColumn("found", F.get(matches, 0))
        .select(
            *(column for column in polls.columns if column != "list_path"),
            F.isnotnull("envelope").alias("is_readable"),
            F.col("envelope.last_updated").alias("last_updated_text"),
            parse_posix_timestamp("envelope.last_updated").alias("last_updated"),
            to_int("envelope.ttl").alias("ttl"),
            F.col("found.path").alias("list_path"),
            parse_object_array(F.col("found.value")).alias("items"),
        )
    )


def _escape_field_name(name: Column) -> Column:
    return F.regexp_replace(name, rf"^(?=[\[{{{_ESCAPE_PREFIX}])", _ESCAPE_PREFIX)


def _quote_numbers(text: Column) -> Column:
    # Few payloads need quoting or escaping, and checking is much cheaper than rewriting.
    quoted = F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')
    return F.when(text.rlike(_RESPELLED_NUMBER), quoted).otherwise(text)


def _escape_ambiguous_strings(text: Column) -> Column:
    may_need_escape = any_of(
        text.contains(f'"{char}') for char in ("[", "{", _ESCAPE_PREFIX, "\\")
    )
    escaped = F.regexp_replace(text, _AMBIGUOUS_STRING_START, f'"{_ESCAPE_PREFIX}')
    return F.when(may_need_escape, escaped).otherwise(text)


def _with_parsed_json(df: DataFrame, name: str, text: Column, schema: str) -> DataFrame:
    """Parse `text` into column `name`, which is null unless the text is exactly one JSON object.

    `from_json` ignores trailing content, so the text is parsed as the first element of an array
    and accepted only if the appended sentinel comes next. It also keeps parsing after some errors,
    which only the corrupt record column reveals.
    """
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(f',{{"ttl":"{_END_TOKEN}"}}]}}')
    )
    parsed = F.from_json(
        wrapped, f"items array<{schema}>, corrupt string", _STRICT_JSON_OPTIONS
    )
    document, next_item = (F.get(f"{name}.items", index) for index in (0, 1))
    is_well_formed = F.isnull(f"{name}.corrupt") & (next_item.ttl == _END_TOKEN)
    return df.withColumn(name, parsed).withColumn(
        name, F.when(is_well_formed, document)
    )


def unescape_text(text: Column) -> Column:
    """Strip the escape prefix to restore the original field name or string."""
    return F.when(text.startswith(_ESCAPE_PREFIX), F.substr(text, F.lit(2))).otherwise(
        text
    )


def scalar(value: Column) -> Column:
    """Return the text of a string, number or boolean, or null for an object or array."""
    return F.when(~(is_object(value) | value.startswith("[")), unescape_text(value))


def is_object(value: Column) -> Column:
    """Return whether a field holds a nested object."""
    return value.startswith("{")


def holds_no_value(value: Column) -> Column:
    """Return whether a field is an empty object or, recursively, contains only such objects."""
    without_keys = F.regexp_replace(value, f'"{_REST_OF_STRING}:', "")
    return is_object(value) & without_keys.rlike(r"^[{},]+\z")


def fields_of(value: Column) -> Column:
    """Parse a nested object into a field map; return null for any other value."""
    return _parse_nested_json(value, "{", _FIELD_MAP_TYPE)


def parse_object_array(value: Column) -> Column:
    """Parse each item of a nested array with `fields_of`; return null for any other value."""
    return F.transform(_parse_nested_json(value, "[", "array<string>"), fields_of)


def json_type(value: Column) -> Column:
    """Return the JSON type of a value that was read with `keep_json_types`."""
    type_checks = {
        "null": value.isNull(),
        "string": value.startswith(_ESCAPE_PREFIX),
        "boolean": value.isin("true", "false"),
        "array": value.startswith("["),
        "object": is_object(value),
    }
    return first_matching_label(type_checks, otherwise="number")


def _parse_nested_json(value: Column, bracket: str, schema: str) -> Column:
    return F.when(value.startswith(bracket), F.from_json(value, schema))
