"""Build the service's nested responses from flat forecast and violation rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from wickwatch.functions.candles import VALUE_COLUMNS
from wickwatch.functions.columns import record, translate
from wickwatch.operators.user_model import MODEL_FAILED, VERSION_COLUMNS
from wickwatch.operators.validation import STATUS_CODES, is_accepted
from wickwatch.sources.requests import is_batch
from wickwatch.sources.sinks import to_json_string

_ITEM_KEY = ("request_no", "item_pos")


def assemble_responses(forecasts_df: DataFrame) -> DataFrame:
    """Return one row per item, with its points in horizon order as `prediction`. Null values are filled with 0.

    Each group holds one item's horizon, so its size is bounded by validation.
    """
    point = record(
        timestamp=col("ts"),
        **{name: coalesce(name, lit(0.0)) for name in VALUE_COLUMNS},
    )
    return (
        forecasts_df.groupBy(*_ITEM_KEY, "route", "series_id", *VERSION_COLUMNS)
        .agg(sort_array(collect_list(point)).alias("prediction"))
        .select(
            *_ITEM_KEY,
            "route",
            "series_id",
            "prediction",
            size("prediction").alias("point_count"),
            *VERSION_COLUMNS,
        )
    )


def response_documents(responses_df: DataFrame) -> DataFrame:
    """Return one JSON document per request: an object for a single request, an array in item order for a batch."""
    response = struct(*_ITEM_KEY, "series_id", "prediction", *VERSION_COLUMNS)
    responses = col("answers")
    return (
        responses_df.groupBy("request_no", "route")
        .agg(sort_array(collect_list(response)).alias("answers"))
        .select(
            when(is_batch(), to_json_string(responses))
            .otherwise(to_json_string(responses[0]))
            .alias("document")
        )
    )


def with_response_documents(outcomes_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Add a JSON `document` to each request from `with_model_failures`: its scored items' responses, or an error."""

    def build_point(ts: Column, candle: Column) -> Column:
        return record(timestamp=ts, **{name: candle[name] for name in VALUE_COLUMNS})

    response = struct(
        "series_id",
        zip_with("horizon", "forecast", build_point).alias("prediction"),
        *VERSION_COLUMNS,
    )
    sorted_responses = sort_array(
        collect_list(struct("item_pos", response.alias("response")))
    )["response"]
    responses = col("responses")
    error = record(
        error=when(
            col("status_code") == STATUS_CODES["invalid"], "ValidationError"
        ).otherwise("InternalError"),
        message=_error_message(),
        details=struct("outcome", "item_count", "bad_items", "failed_items"),
        request_id=col("request_no").cast("string"),
        timestamp=col("sent_at"),
    )
    success_json = when(is_batch(), to_json_string(responses)).otherwise(
        to_json_string(responses[0])
    )
    return outcomes_df.join(
        scored_df.groupBy("request_no").agg(sorted_responses.alias("responses")),
        "request_no",
        "left",
    ).select(
        *outcomes_df.columns,
        when(is_accepted(), success_json)
        .otherwise(to_json_string(error))
        .alias("document"),
    )


def assemble_errors(rejected_df: DataFrame, violations_df: DataFrame) -> DataFrame:
    """Return one row per rejected request with its `status_code`, `error` type, `message` and violation `details`.

    Each group holds the violations of one request body, so its size is bounded by the service's size limit.
    """
    detail = struct("item_pos", "idx", "field", "rule", "value", "constraint")
    details_df = violations_df.groupBy("request_no").agg(
        sort_array(collect_list(detail)).alias("details")
    )
    return rejected_df.join(details_df, "request_no", "left").select(
        "request_no",
        "status_code",
        when(col("details").isNull(), "BatchError")
        .otherwise("ValidationError")
        .alias("error"),
        _error_message().alias("message"),
        coalesce("details", array()).alias("details"),
        col("sent_at").alias("timestamp"),
    )


def check_one_forecast_per_item(
    items_df: DataFrame, forecasts_df: DataFrame, points_per_row: Column
) -> None:
    """Raise if an item's forecast point count differs from its horizon length, or if points match no item.

    `points_per_row` is the number of points in one row of `forecasts_df`.
    """
    expected_df = items_df.select(*_ITEM_KEY, (-size("horizon")).alias("points"))
    actual_df = forecasts_df.select(*_ITEM_KEY, points_per_row.alias("points"))
    diff_df = (
        expected_df.union(actual_df)
        .groupBy(*_ITEM_KEY)
        .agg(F.sum("points").alias("surplus"))
    )
    mismatch = diff_df.filter(col("surplus") != 0).first()
    if mismatch:
        raise RuntimeError(
            f"item {mismatch.item_pos} of request {mismatch.request_no} has {mismatch.surplus:+d} points against its horizon"
        )


def _error_message() -> Column:
    """Map a failed request's outcome to a human-readable error message."""
    messages = {
        "malformed": lit("the body is not a JSON object of the expected form"),
        "invalid": format_string(
            "%d of %d items failed validation", "bad_items", "item_count"
        ),
        "empty_batch": lit("the batch has no items"),
        "mixed_parameters": concat(lit("the items differ in "), "differing"),
        MODEL_FAILED: lit("the model could not forecast every item"),
    }
    return translate("outcome", messages)
