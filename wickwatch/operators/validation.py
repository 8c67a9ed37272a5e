"""Validate forecast requests against the service's rules and flatten the accepted ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_zip,
    col,
    concat,
    forall,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from wickwatch.functions.candles import is_valid
from wickwatch.functions.columns import first_match, is_true, translate
from wickwatch.operators.barrier import compute_once
from wickwatch.settings import (
    DEFAULT_FORECAST,
    MAX_CANDLES,
    MAX_HORIZON,
    PARAMETER_NAMES,
    ForecastSettings,
)
from wickwatch.sources.requests import parse_requests

# HTTP status code that the service returns for each outcome.
STATUS_CODES = {
    "malformed": 422,
    "invalid": 422,
    "empty_batch": 500,
    "mixed_parameters": 500,
    "accepted": 200,
}

REQUEST_COLUMNS = ("request_no", "service", "sent_at", "route", "body")
VERDICT_COLUMNS = ("outcome", "status_code", "item_count", "bad_items", "differing")


def validate_requests(
    requests_df: DataFrame,
    settings: ForecastSettings = DEFAULT_FORECAST,
    fill_null_overrides: bool = False,
    allow_mixed_parameters: bool = False,
) -> DataFrame:
    """Parse the request bodies (see `parse_requests`) and add the `VERDICT_COLUMNS`.

    One invalid candle rejects the whole request. The service forecasts a batch in one model call, so all items must
    have the same parameters; Spark has no such constraint, and `allow_mixed_parameters` disables the check.
    """
    items = col("items")
    parameter_mismatches = {
        name: size(array_distinct(items["parameters"][name])) > 1
        for name in PARAMETER_NAMES
    }
    parsed_df = compute_once(
        parse_requests(requests_df, settings, fill_null_overrides),
        item_count=array_size(items),
        bad_items=array_size(F.filter(items, lambda item: ~is_valid_item(item))),
        differing=first_match(parameter_mismatches),
    )
    outcome = first_match(
        {
            "malformed": col("item_count").isNull(),
            "invalid": col("bad_items") > 0,
            "empty_batch": col("item_count") == 0,
            "mixed_parameters": col("differing").isNotNull()
            & lit(not allow_mixed_parameters),
        },
        otherwise="accepted",
    )
    return parsed_df.withColumn("outcome", outcome).withColumns(
        {
            "status_code": translate("outcome", STATUS_CODES),
            "differing": when(col("outcome") == "mixed_parameters", col("differing")),
        }
    )


def is_valid_item(item: Column) -> Column:
    """Return whether a parsed item passes all rules. Input and horizon timestamps, concatenated, must strictly increase."""
    candles = item["candles"]
    timestamps = item["timestamps"]
    horizon = item["horizon"]
    all_timestamps = concat(timestamps, horizon)
    return is_true(
        item["header_valid"]
        & array_size(candles).between(1, MAX_CANDLES)
        & array_size(horizon).between(1, MAX_HORIZON)
        & (array_size(timestamps) == array_size(candles))
        & forall(candles, lambda candle: is_valid(candle.getField))
        & (sort_array(array_distinct(all_timestamps)) == all_timestamps)
        & get(timestamps, 0).isNotNull()
    )


def is_accepted() -> Column:
    """Return whether a validated request was accepted for forecasting."""
    return col("outcome") == "accepted"


def drop_accepted_bodies(validated_df: DataFrame) -> DataFrame:
    """Null out accepted requests' bodies for caching, keeping the parsed items and the bodies of rejected requests."""
    body = when(~is_accepted(), col("body"))
    return validated_df.withColumn("body", body).select(
        *REQUEST_COLUMNS, *VERDICT_COLUMNS, "items"
    )


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected requests as originally sent, with their validation results."""
    return validated_df.filter(~is_accepted()).select(
        *REQUEST_COLUMNS, *VERDICT_COLUMNS
    )


def explode_items(validated_df: DataFrame, *keep: str) -> DataFrame:
    """Return one row per item: `request_no`, the `keep` columns, the 0-based `item_pos` and the item's fields."""
    return validated_df.select(
        "request_no", *keep, posexplode("items").alias("item_pos", "item")
    ).select("request_no", *keep, "item_pos", "item.*")


def explode_accepted_items(validated_df: DataFrame, *keep: str) -> DataFrame:
    """Apply `explode_items` to accepted requests only."""
    return explode_items(validated_df.filter(is_accepted()), *keep)


def explode_candles(items_df: DataFrame) -> DataFrame:
    """Return one row per candle of each item, paired with the timestamp at the same position."""
    return items_df.select(
        "request_no",
        "item_pos",
        "series_id",
        posexplode(arrays_zip("timestamps", "candles")),
    ).select(
        "request_no",
        "item_pos",
        "pos",
        "series_id",
        col("col.timestamps").alias("ts"),
        "col.candles.*",
    )


def explode_prediction_timestamps(items_df: DataFrame) -> DataFrame:
    """Return one row per prediction timestamp of each item, with its 1-based `step`."""
    return items_df.select(
        "request_no", "item_pos", "series_id", posexplode("horizon").alias("pos", "ts")
    ).select(
        "request_no", "item_pos", (col("pos") + 1).alias("step"), "series_id", "ts"
    )
