"""Parse request bodies into typed items.

Bodies are bounded by the service's size limit, so each request stays in one row and can be parsed and validated
without a shuffle. Unparsable input becomes a value that fails validation instead of raising an error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    lit,
    map_contains_key,
    transform,
    when,
)

from wickwatch.functions.candles import PRICE_COLUMNS, SIZE_COLUMNS, VALUE_COLUMNS
from wickwatch.functions.columns import is_true, let, record
from wickwatch.functions.documents import (
    is_missing,
    is_whole_number,
    is_single_json_object,
    json_string,
    get_variant_field,
    parse_json_variant,
    parse_json_struct,
    parse_number,
    parse_timestamps,
)
from wickwatch.operators.barrier import compute_once
from wickwatch.session import allow_duplicate_json_keys
from wickwatch.settings import (
    BATCH_ROUTE,
    DEFAULT_FORECAST,
    PARAMETER_NAMES,
    INTEGER_PARAMETERS,
    ForecastSettings,
)

# The declared schema of an item. Numbers are read as strings because clients may quote them, and
# objects as maps to distinguish a missing key from an explicit null.
ITEM_SCHEMA = {
    "series_id": "variant",
    "candles": "array<map<string,string>>",
    "timestamps": "array<string>",
    "prediction_timestamps": "array<string>",
    "overrides": "map<string,string>",
}

# Fast-path schema for the common case where all candle values are JSON numbers.
_FAST_PATH_ITEM_SCHEMA = f"""
    series_id variant, candles array<struct<{", ".join(f"{name} double" for name in VALUE_COLUMNS)}>>,
    timestamps array<string>, prediction_timestamps array<string>, overrides variant"""

# Matches a null volume or amount, or a Unicode-escaped letter that could be part of either key.
_NULL_SIZE_PATTERN = r'"(?:volume|amount)"\s*:\s*null|\\u00[67]'


def parse_requests(
    requests: DataFrame,
    settings: ForecastSettings = DEFAULT_FORECAST,
    fill_null_overrides: bool = False,
) -> DataFrame:
    """Parse each body into a typed `items` column, which is null for malformed bodies.

    An item has `series_id`, `candles`, `timestamps`, `horizon`, `overridden`, `parameters`, and `header_valid`
    (whether its id and overrides are valid). Without overrides, parameters come from `settings`. A null override
    stays null, as in the service, unless `fill_null_overrides` is set. Duplicate keys use the last value.
    """
    allow_duplicate_json_keys(requests.sparkSession)
    decoded_items = coalesce(
        _parse_items_fast_path(), transform(sent_items(), _parse_item_fallback)
    )
    items = transform(
        decoded_items, lambda item: _parse_item(item, settings, fill_null_overrides)
    )
    return compute_once(requests, items=items)


def sent_items() -> Column:
    """Return a body's raw items as variants, or null if the body is malformed."""
    return let(
        parse_json_variant(col("body")),
        lambda body: when(
            is_batch(), get_variant_field(body, "items", "array<variant>")
        ).when(body.isNotNull(), array(body)),
    )


def is_batch() -> Column:
    """Check whether a request was sent to the batch route."""
    return col("route") == BATCH_ROUTE


def get_item_field(item: Column, key: str) -> Column:
    """Extract a field from a raw item, cast to its type in `ITEM_SCHEMA`."""
    return get_variant_field(item, key, ITEM_SCHEMA[key])


def default_parameters(settings: ForecastSettings) -> Column:
    """Return the parameters struct for an item without overrides."""
    return record(
        **{name: lit(float(getattr(settings, name))) for name in PARAMETER_NAMES}
    )


def parameter_names() -> Column:
    """Return the required override keys as an array."""
    return lit(list(PARAMETER_NAMES))


def is_parsable_override(name: Column, raw_value: Column) -> Column:
    """Check whether an override is null or numeric. Integer parameters require a whole number."""
    number = parse_number(raw_value)
    return raw_value.isNull() | when(
        name.isin(*INTEGER_PARAMETERS), is_true(is_whole_number(number))
    ).otherwise(number.isNotNull())


def _parse_item(
    item: Column, settings: ForecastSettings, fill_null_overrides: bool
) -> Column:
    raw_id = item["series_id"]
    series_id = json_string(raw_id)
    overrides = item["overrides"].try_cast(ITEM_SCHEMA["overrides"])
    has_overrides = ~is_missing(item["overrides"])
    overrides_valid = forall(
        parameter_names(),
        lambda name: map_contains_key(overrides, name)
        & is_parsable_override(name, overrides[name]),
    )

    def parse_override(name: str) -> Column:
        number = parse_number(overrides[name])
        return (
            coalesce(number, lit(float(getattr(settings, name))))
            if fill_null_overrides
            else number
        )

    parameters = record(**{name: parse_override(name) for name in PARAMETER_NAMES})
    return record(
        series_id=series_id,
        candles=item["candles"],
        timestamps=parse_timestamps(item["timestamps"]),
        horizon=parse_timestamps(item["prediction_timestamps"]),
        overridden=has_overrides,
        parameters=when(has_overrides, parameters).otherwise(
            default_parameters(settings)
        ),
        header_valid=(series_id.isNotNull() | (is_missing(raw_id) & ~is_batch()))
        & (~has_overrides | overrides_valid),
    )


def _parse_items_fast_path() -> Column:
    """Parse items if the body matches `_FAST_PATH_ITEM_SCHEMA` and has no null volume or amount; otherwise return null.

    This covers nearly all bodies, and parsing directly to doubles is several times faster than the fallback.
    """
    body = col("body")

    def fill_missing_sizes(candle: Column) -> Column:
        sizes = {name: coalesce(candle[name] + 0.0, lit(0.0)) for name in SIZE_COLUMNS}
        return record(**{name: candle[name] for name in PRICE_COLUMNS}, **sizes)

    def select_item_fields(document: Column) -> Column:
        return record(**{key: document[key] for key in ITEM_SCHEMA})

    def extract_items(document: Column) -> Column:
        items = when(is_batch(), document["items"]).otherwise(
            array(select_item_fields(document))
        )
        return when(
            is_single_json_object(document, body) & document["misfit"].isNull(), items
        )

    items = let(
        parse_json_struct(
            body,
            f"{_FAST_PATH_ITEM_SCHEMA}, items array<struct<{_FAST_PATH_ITEM_SCHEMA}>>",
        ),
        extract_items,
    )
    return when(
        ~(body.contains("null") & body.rlike(_NULL_SIZE_PATTERN)),
        transform(
            items,
            lambda item: item.withField(
                "candles", transform(item["candles"], fill_missing_sizes)
            ),
        ),
    )


def _parse_item_fallback(sent: Column) -> Column:
    """Parse any raw item into the same item struct that `_parse_items_fast_path` produces."""
    fields = {key: get_item_field(sent, key) for key in ITEM_SCHEMA}
    fields |= {
        "candles": transform(fields["candles"], _parse_candle),
        "overrides": get_variant_field(sent, "overrides"),
    }
    return record(**fields)


def _parse_candle(candle: Column) -> Column:
    """Parse a candle. Missing sizes default to 0 and nulls stay null, so unparsable sizes become NaN to fail validation."""

    def parse_size(name: str) -> Column:
        raw_value = candle[name]
        return when(
            raw_value.isNotNull(), coalesce(parse_number(raw_value), lit(math.nan))
        ).when(~map_contains_key(candle, name), 0.0)

    return record(
        **{name: parse_number(candle[name]) for name in PRICE_COLUMNS},
        **{name: parse_size(name) for name in SIZE_COLUMNS},
    )
