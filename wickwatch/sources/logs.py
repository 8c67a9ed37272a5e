"""Parse the service's JSON log lines into typed records."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, replace, when

from wickwatch.functions.columns import any_of, first_match
from wickwatch.functions.documents import (
    is_whole_number,
    is_single_json_object,
    json_integer,
    json_string,
    parse_json_struct,
)
from wickwatch.operators.barrier import compute_once
from wickwatch.session import allow_duplicate_json_keys

# The declared schema of a record's optional keys. `timestamp`, `level` and `message` are required.
OPTIONAL_KEYS = {
    "logger": "string",
    "request_id": "string",
    "container": "string",
    "client_host": "string",
    "path": "string",
    "method": "string",
    "status_code": "int",
    "latency_ms": "double",
    "model_inference_ms": "double",
    "queue_time_ms": "double",
    "series_id": "string",
    "rows": "int",
    "pred_len": "int",
    "series_count": "int",
    "request_size_bytes": "bigint",
    "response_size_bytes": "bigint",
    "error_type": "string",
    "error_message": "string",
    "timeout_seconds": "double",
    "exc_info": "string",
}
KEY_TO_COLUMN = {key: "input_rows" if key == "rows" else key for key in OPTIONAL_KEYS}

# Ordered by increasing severity.
LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")

COMPLETION_MESSAGE = "request completed"

# Maximum delay in seconds between a request's prediction log line and its completion log line.
COMPLETION_DELAY = 5

# Parse integers as a wider type first, since JSON may encode them with a decimal point or an exponent.
_PARSE_TYPE_OVERRIDES = {"int": "double", "bigint": "variant"}
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}\z"


def parse_lines(
    lines: DataFrame, keys: Collection[str] = tuple(OPTIONAL_KEYS)
) -> DataFrame:
    """Add `ts`, `level`, `message`, the requested optional `keys`, and a failure `reason` (null for valid records)."""
    allow_duplicate_json_keys(lines.sparkSession)
    line, document = col("line"), col("_document")
    key_types = {key: OPTIONAL_KEYS[key] for key in keys}
    fields = ["timestamp string", "level variant", "message variant"]
    fields += [
        f"`{key}` {_PARSE_TYPE_OVERRIDES.get(data_type, data_type)}"
        for key, data_type in key_types.items()
    ]
    raw_ts = document["timestamp"]
    parsed_df = compute_once(
        compute_once(lines, _document=parse_json_struct(line, ", ".join(fields))),
        _whole=is_single_json_object(document, line),
        ts=when(
            raw_ts.rlike(_TIMESTAMP_PATTERN),
            replace(raw_ts, lit(","), lit(".")).try_cast("timestamp_ntz"),
        ),
        level=json_string(document["level"]),
        message=json_string(document["message"]),
    )
    reason = first_match(
        {
            "no_json_object": ~col("_whole"),
            "no_level": col("level").isNull(),
            "no_message": col("message").isNull(),
            "no_timestamp": col("ts").isNull(),
        }
    )
    optional_columns = {
        KEY_TO_COLUMN[key]: _cast_value(document[key], data_type)
        for key, data_type in key_types.items()
    }
    return parsed_df.withColumns({**optional_columns, "reason": reason}).drop(
        "_document", "_whole"
    )


def is_valid_record() -> Column:
    """Check whether a parsed line is a single JSON object with a timestamp, a level and a message."""
    return col("reason").isNull()


def unparsed_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that failed to parse, with the failure `reason`."""
    return (
        parse_lines(lines, keys=())
        .filter(~is_valid_record())
        .select(*lines.columns, "reason")
    )


def may_contain(*phrases: str) -> Column:
    """Build a cheap prefilter on raw lines to avoid parsing most of them. Phrases must contain only letters and spaces.

    JSON can escape these characters only as Unicode escapes, which also pass the filter, so there are no false negatives.
    """
    return any_of(col("line").contains(text) for text in (*phrases, "\\u"))


def _cast_value(value: Column, data_type: str) -> Column:
    if data_type == "int":
        return when(is_whole_number(value), value.try_cast("int"))
    return json_integer(value) if data_type == "bigint" else value
