"""Numeric expressions that guard against NaN, infinity and division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    covar_pop,
    greatest,
    least,
    lit,
    ln,
    regr_slope,
    shiftrightunsigned,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from wickwatch.functions.columns import ColumnOrName, as_column, first_match

MEGABYTE = 2**20
GIGABYTE = 2**30


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is finite. Also rejects NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def clamp(value: Column, low: float | Column, high: float | Column) -> Column:
    """Clamp a value to [low, high]. Null and NaN become `high`."""
    return greatest(least(value, lit(high)), lit(low))


def log_return(price: Column, previous: Column) -> Column:
    """Compute ln(price / previous), even when the ratio overflows or underflows a double."""
    ratio = price / previous
    return when(ratio.between(1e-300, 1e300), ln(ratio)).otherwise(
        ln(price) - ln(previous)
    )


def uniform(*keys: ColumnOrName) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def work_units(
    input_rows: ColumnOrName, steps: ColumnOrName, samples: ColumnOrName
) -> Column:
    """Estimate a forecast's compute cost: each step attends to the input and all steps, once per sample."""
    steps = as_column(steps)
    return (as_column(input_rows).cast("double") + steps) * steps * as_column(samples)


def service_level_band(
    value: Column, target: float, acceptable: float, critical: float
) -> Column:
    """Classify a lower-is-better metric into a service level band."""
    bands = {
        "target": value < target,
        "acceptable": value < acceptable,
        "critical": value > critical,
    }
    return first_match({**bands, "degraded": value.isNotNull()})


def share(condition: Column) -> Column:
    """Return the fraction of rows in a group that meet the condition."""
    return try_divide(count_if(condition), count("*"))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct values. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)


def slope(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Return a group's least-squares slope over non-null pairs: null if `x` is constant, 0 if only `y` is."""
    x, y = _complete_pairs(x, y)
    return when(
        has_multiple_values(x),
        when(has_multiple_values(y), regr_slope(y, x)).otherwise(0.0),
    )


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return a group's Pearson correlation over non-null pairs, or null if either column is constant."""
    x, y = _complete_pairs(x, y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def _complete_pairs(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    x, y = as_column(x), as_column(y)
    return when(y.isNotNull(), x), when(x.isNotNull(), y)
