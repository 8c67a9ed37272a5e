"""Strict parsing of JSON documents.

Spark's parsers ignore trailing content after the first value and coerce values of the wrong type to strings.
These functions detect both cases. A VARIANT distinguishes a missing key, an explicit null and a type mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    from_json,
    is_variant_null,
    lit,
    octet_length,
    regexp_extract,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from wickwatch.functions.clock import MINUTE, seconds
from wickwatch.functions.columns import is_true, let, null_if_empty

_SENTINEL_KEY = "_end_of_document"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

_NUMBER_PATTERN = (
    r"\A\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*\z"
)
_LOCAL_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?"
_TIMESTAMP_PATTERN = (
    rf"\A({_LOCAL_TIMESTAMP_PATTERN})(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
_UTC_TIMESTAMP_LIST_PATTERN = rf"\A(?:{_LOCAL_TIMESTAMP_PATTERN}Z?(?:,|\z))*+\z"


def parse_json_struct(text: Column, schema_ddl: str) -> Column:
    """Parse JSON text into a struct. Check `is_single_json_object` before using its fields.

    A value that does not match the schema becomes null without affecting other fields, and sets the
    corrupt record field `misfit`.
    """
    return from_json(
        _append_checksum_key(text),
        f"{schema_ddl}, {_SENTINEL_KEY} bigint, misfit string",
        _STRICT_JSON_OPTIONS,
    )


def is_single_json_object(document: Column, text: Column) -> Column:
    """Check that `text` is exactly one JSON object, given its `document` from `parse_json_struct`."""
    return is_true(document[_SENTINEL_KEY] == xxhash64(text))


def parse_json_variant(text: Column) -> Column:
    """Parse text into a variant, or return null unless it is exactly one JSON object."""
    return let(
        try_parse_json(_append_checksum_key(text)),
        lambda document: when(
            get_variant_field(document, _SENTINEL_KEY, "bigint") == xxhash64(text),
            document,
        ),
    )


def get_variant_field(document: Column, key: str, data_type: str = "variant") -> Column:
    """Extract a variant field, or return null if it is missing or cannot be cast to `data_type`."""
    return try_variant_get(document, f"$.{key}", data_type)


def is_missing(value: Column) -> Column:
    """Check whether a variant is absent or an explicit JSON null."""
    return value.isNull() | is_variant_null(value)


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object."""
    return value.try_cast("map<string,variant>").isNotNull()


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, else null. Only strings can be cast to binary."""
    return value.try_cast("binary").cast("string")


def json_integer(value: Column) -> Column:
    """Return a variant as a bigint if it is a whole JSON number, else null."""
    is_number = json_string(value).isNull() & ~value.cast("string").isin(
        "true", "false"
    )
    return when(
        is_number & is_whole_number(value.try_cast("double")), value.try_cast("bigint")
    )


def is_whole_number(number: Column) -> Column:
    """Check that a number has no fractional part. Returns false for NaN and infinity."""
    return number % 1 == 0


def parse_number(text: Column) -> Column:
    """Parse text as a double, or return null if invalid. Accepts NaN and infinity, and normalizes -0.0 to 0.0."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double") + 0.0)


def parse_timestamps(texts: Column) -> Column:
    """Parse an array of ISO 8601 timestamps to UTC. Invalid entries become null.

    Fractional seconds and zone offsets are optional. Most arrays have no offsets, so a fast path validates
    them with a single regex match and casts the whole array.
    """
    has_no_offsets = array_join(texts, ",").rlike(_UTC_TIMESTAMP_LIST_PATTERN)
    return when(has_no_offsets, texts.try_cast("array<timestamp_ntz>")).otherwise(
        transform(texts, _parse_timestamp)
    )


def _parse_timestamp(text: Column) -> Column:
    local_ts = regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    sign = substring(text, -6, 1)
    offset_minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    offset = seconds(MINUTE) * offset_minutes
    return (
        when(sign == "+", local_ts - offset)
        .when(sign == "-", local_ts + offset)
        .otherwise(local_ts)
    )


def _append_checksum_key(text: Column) -> Column:
    """Insert the text's checksum as a sentinel field before its final brace. Returns null unless it ends in one.

    The field lands in the top-level object only if that brace closes it. Input cannot realistically spoof
    the sentinel, since it would have to contain its own checksum.
    """
    before_last_byte = substring(
        text.cast("binary"), lit(1), octet_length(text) - 1
    ).cast("string")
    before_last_brace = null_if_empty(regexp_extract(text, r"(?s)\A(.*)\}\s*\z", 1))
    json_prefix = when(text.endswith("}"), before_last_byte).otherwise(
        before_last_brace
    )
    comma = when(text.contains('"'), ",").otherwise("")
    return concat(
        json_prefix,
        comma,
        lit(f'"{_SENTINEL_KEY}":'),
        xxhash64(text).cast("string"),
        lit("}"),
    )
