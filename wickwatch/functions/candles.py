"""Candle validation rules, standardization and tokenization."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, greatest, least, stddev_pop, when

from wickwatch.functions.columns import all_of, any_of, first_match, is_true
from wickwatch.functions.numeric import clamp, has_multiple_values

PRICE_COLUMNS = ("open", "high", "low", "close")
SIZE_COLUMNS = ("volume", "amount")
VALUE_COLUMNS = PRICE_COLUMNS + SIZE_COLUMNS

# Added to the standard deviation to avoid division by zero.
SCALE_EPSILON = 1e-5

# Each quantization cell is encoded as one of 32 coarse tokens followed by one of 32 fine tokens.
TOKENS_PER_LEVEL = 32
NUM_CELLS = TOKENS_PER_LEVEL**2
CENTRE_CELL = NUM_CELLS // 2

# Looks up a candle field by name: `F.col` for a flat row, `candle.getField` for a struct.
FieldGetter = Callable[[str], Column]


def is_valid_price(value: Column) -> Column:
    """Check that a price is positive. Accepts infinity but rejects NaN, which Spark orders above it."""
    return (value > 0) & (value <= math.inf)


def is_valid_size(value: Column) -> Column:
    """Check that a size is null or non-negative. Rejects NaN."""
    return value.isNull() | value.between(0, math.inf)


def rule_violations(get_field: FieldGetter = col) -> dict[str, Column]:
    """Map each validation rule to its violation condition, in reporting order."""
    return {
        "bad_price": ~is_true(
            all_of(is_valid_price(get_field(name)) for name in PRICE_COLUMNS)
        ),
        "bad_size": ~all_of(is_valid_size(get_field(name)) for name in SIZE_COLUMNS),
        "low_too_high": get_field("low") > least(get_field("open"), get_field("close")),
        "high_too_low": get_field("high")
        < greatest(get_field("open"), get_field("close")),
    }


def first_violated_rule(get_field: FieldGetter = col) -> Column:
    """Return the name of the first rule the candle violates, or null."""
    return first_match(rule_violations(get_field))


def is_valid(get_field: FieldGetter = col) -> Column:
    """Check that a candle passes every rule, using plain comparisons to allow predicate pushdown."""
    low, high = get_field("low"), get_field("high")
    return (
        (low > 0)
        & (high <= math.inf)
        & get_field("open").between(low, high)
        & get_field("close").between(low, high)
        & is_valid_size(get_field("volume"))
        & is_valid_size(get_field("amount"))
    )


def has_infinite_value() -> Column:
    """Check whether any value is infinite. Assumes a valid candle, where `high` bounds the other prices."""
    return any_of(col(name).eqNullSafe(math.inf) for name in ("high", *SIZE_COLUMNS))


def mean_and_stddev(name: str) -> list[Column]:
    """Return the `mean_<name>` and `sd_<name>` aggregates, which are exact for a constant column."""
    is_non_constant = has_multiple_values(name)
    return [
        when(is_non_constant, avg(name)).otherwise(F.min(name)).alias(f"mean_{name}"),
        when(is_non_constant, stddev_pop(name)).otherwise(0.0).alias(f"sd_{name}"),
    ]


def standardize(name: str, clip: float) -> Column:
    """Return a column's z-score, clipped to [-clip, clip]. Requires its `mean_and_stddev` columns."""
    return clamp(
        (col(name) - col(f"mean_{name}")) / (col(f"sd_{name}") + SCALE_EPSILON),
        -clip,
        clip,
    )


def unstandardize(name: str, z_score: Column) -> Column:
    """Invert `standardize`. Clipped values cannot be recovered."""
    return col(f"mean_{name}") + z_score * (col(f"sd_{name}") + SCALE_EPSILON)


def quantize(value: Column, cells_per_unit: int) -> Column:
    """Map a zero-centred value to its cell index, clamping out-of-range values to the outermost cells."""
    cell = clamp(F.round(value * cells_per_unit) + CENTRE_CELL, 0, NUM_CELLS - 1)
    return when(value.isNotNull(), cell.cast("int"))


def dequantize(cell: Column, cells_per_unit: int) -> Column:
    """Return the value at the centre of a cell."""
    return (cell - CENTRE_CELL) / cells_per_unit


def coarse_token(cell: Column) -> Column:
    """Return a cell's first token: the index of its coarse bucket."""
    return floor(cell / TOKENS_PER_LEVEL).cast("int")


def fine_token(cell: Column) -> Column:
    """Return a cell's second token: its offset within the coarse bucket."""
    return cell % TOKENS_PER_LEVEL
