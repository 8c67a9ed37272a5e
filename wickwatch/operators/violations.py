"""Detailed validation errors for rejected requests.

Validation follows the service's three tiers. Every field error is reported. A candle's OHLC consistency is checked
only if its fields are valid. Only the first series-level violation is reported, and only for an item with no
other violations. Details are computed for rejected requests only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    isnan,
    lit,
    map_contains_key,
    posexplode_outer,
    size,
    transform,
    when,
    zip_with,
)

from wickwatch.functions.arrays import last, map_adjacent_pairs
from wickwatch.functions.candles import (
    PRICE_COLUMNS,
    VALUE_COLUMNS,
    rule_violations,
    is_valid_price,
    is_valid_size,
    is_valid,
)
from wickwatch.functions.columns import let, record
from wickwatch.functions.documents import is_missing, is_object, get_variant_field
from wickwatch.operators.barrier import compute_once
from wickwatch.settings import MAX_CANDLES, MAX_HORIZON
from wickwatch.sources.requests import (
    is_batch,
    is_parsable_override,
    get_item_field,
    parameter_names,
    sent_items,
)


def list_violations(validated_requests: DataFrame) -> DataFrame:
    """Return one row per violation: request_no, item_pos, rule, field, idx, the invalid value and its constraint."""
    is_malformed = col("outcome") == "malformed"
    items = (
        compute_once(
            validated_requests.filter(col("outcome").isin("malformed", "invalid")),
            sent_items=sent_items(),
        )
        .select(
            "request_no",
            "route",
            "outcome",
            posexplode_outer(arrays_zip("sent_items", "items")),
        )
        .select("request_no", "route", "outcome", col("pos").alias("item_pos"), "col.*")
    )
    raw_item = col("sent_items")
    item = col("items")
    violations = (
        when(
            is_malformed,
            array(
                _violation(
                    "malformed", None, "a JSON object, for a batch with a list of items"
                )
            ),
        )
        .when(
            ~is_object(raw_item),
            array(_violation("type", "items", "an object", raw_item)),
        )
        .when(size("field_faults") > 0, col("field_faults"))
        .otherwise(array_compact(array(_series_violation(item))))
    )
    return compute_once(items, field_faults=_field_violations(raw_item, item)).select(
        "request_no", "item_pos", inline(violations)
    )


def _violation(
    rule: str,
    field: str | Column | None,
    constraint: str,
    value: Column | None = None,
    idx: Column | None = None,
) -> Column:
    return record(
        rule=lit(rule),
        field=lit(field).cast("string"),
        idx=lit(idx).cast("int"),
        value=lit(value).cast("string"),
        constraint=lit(constraint),
    )


def _field_violations(raw_item: Column, item: Column) -> Column:
    def validate_candle(raw_candle: Column, idx: Column) -> Column:
        return let(
            item["candles"][idx],
            lambda candle: _candle_violations(raw_candle, candle, idx),
        )

    def make_timestamp_validator(
        key: str, timestamps: Column
    ) -> Callable[[Column, Column], Column]:
        return lambda text, idx: array(
            when(
                timestamps[idx].isNull(),
                _violation("type", key, "an ISO time", text, idx),
            )
        )

    return array_compact(
        concat(
            array(_series_id_violation(raw_item, item)),
            _list_field_violations(raw_item, "candles", MAX_CANDLES, validate_candle),
            _list_field_violations(
                raw_item,
                "timestamps",
                None,
                make_timestamp_validator("timestamps", item["timestamps"]),
            ),
            _list_field_violations(
                raw_item,
                "prediction_timestamps",
                MAX_HORIZON,
                make_timestamp_validator("prediction_timestamps", item["horizon"]),
            ),
            _override_violations(raw_item, item),
        )
    )


def _series_id_violation(raw_item: Column, item: Column) -> Column:
    value = get_variant_field(raw_item, "series_id")
    return when(
        is_missing(value),
        when(is_batch(), _violation("required", "series_id", "given in a batch")),
    ).when(
        item["series_id"].isNull(), _violation("type", "series_id", "a string", value)
    )


def _list_field_violations(
    raw_item: Column,
    key: str,
    max_length: int | None,
    validate_entry: Callable[[Column, Column], Column],
) -> Column:
    """Validate a list field. A missing, non-list or wrongly sized value yields one violation and skips entry checks."""
    value = get_variant_field(raw_item, key)
    not_list_violation = when(
        is_missing(value), _violation("required", key, "given")
    ).otherwise(_violation("type", key, "a list", value))
    size_constraint = f"1 to {max_length} entries" if max_length else "at least 1 entry"

    def validate_entries(entries: Column) -> Column:
        length = size(entries)
        has_valid_length = length.between(1, max_length) if max_length else length >= 1
        return (
            when(entries.isNull(), array(not_list_violation))
            .when(
                ~has_valid_length,
                array(_violation("size", key, size_constraint, length)),
            )
            .otherwise(flatten(transform(entries, validate_entry)))
        )

    return let(get_item_field(raw_item, key), validate_entries)


def _candle_violations(raw_candle: Column, candle: Column, idx: Column) -> Column:
    def validate_value(name: Column, number: Column) -> Column:
        text = raw_candle[name]
        is_price = name.isin(*PRICE_COLUMNS)
        is_unparsable = number.isNull() | (
            isnan(number) & ~isnan(text.try_cast("double"))
        )
        return (
            when(
                text.isNull(),
                when(is_price, _violation("required", name, "given", idx=idx)),
            )
            .when(is_unparsable, _violation("type", name, "a number", text, idx))
            .when(
                is_price & ~is_valid_price(number),
                _violation("range", name, "above 0", text, idx),
            )
            .when(
                ~is_valid_size(number),
                _violation("range", name, "at least 0", text, idx),
            )
        )

    violated_rules = rule_violations(candle.getField)
    ohlc_violation = when(
        violated_rules["low_too_high"],
        _violation("ohlc", "low", "at most open and close", candle["low"], idx),
    ).when(
        violated_rules["high_too_low"],
        _violation("ohlc", "high", "at least open and close", candle["high"], idx),
    )
    numbers = array(*(candle[name] for name in VALUE_COLUMNS))
    value_violations = array_compact(
        zip_with(lit(list(VALUE_COLUMNS)), numbers, validate_value)
    )
    return (
        when(is_valid(candle.getField), array())
        .when(
            raw_candle.isNull(),
            array(_violation("type", "candles", "an object", idx=idx)),
        )
        .otherwise(
            let(
                value_violations,
                lambda violations: when(size(violations) > 0, violations).otherwise(
                    array(ohlc_violation)
                ),
            )
        )
    )


def _override_violations(raw_item: Column, item: Column) -> Column:
    overrides = get_item_field(raw_item, "overrides")

    def validate_override(name: Column) -> Column:
        return when(
            ~map_contains_key(overrides, name),
            _violation("required", name, "given, if only as null"),
        ).when(
            ~is_parsable_override(name, overrides[name]),
            _violation(
                "type", name, "a number, whole if it counts something", overrides[name]
            ),
        )

    not_object_violation = _violation(
        "type", "overrides", "an object", get_variant_field(raw_item, "overrides")
    )
    return when(
        item["overridden"] & overrides.isNull(), array(not_object_violation)
    ).otherwise(transform(parameter_names(), validate_override))


def _series_violation(item: Column) -> Column:
    timestamps = item["timestamps"]
    horizon = item["horizon"]

    def validate_order(key: str, entries: Column) -> Column:
        idx = array_position(
            map_adjacent_pairs(entries, lambda current, previous: current > previous),
            False,
        ).cast("int")
        return when(
            idx > 0,
            _violation("order", key, "after the entry before", entries[idx], idx),
        )

    return coalesce(
        when(
            size(timestamps) != size(item["candles"]),
            _violation("length", "timestamps", "one per candle", size(timestamps)),
        ),
        validate_order("timestamps", timestamps),
        validate_order("prediction_timestamps", horizon),
        when(
            horizon[0] <= last(timestamps),
            _violation(
                "overlap",
                "prediction_timestamps",
                "after the last input time",
                horizon[0],
                lit(0),
            ),
        ),
    )
