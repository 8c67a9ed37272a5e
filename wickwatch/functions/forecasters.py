"""Closed-form forecasts from an array of close prices, oldest first. None requires an iterative rollout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    expm1,
    greatest,
    lit,
    ln,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from wickwatch.functions.arrays import last, mean, tail
from wickwatch.functions.columns import let, record
from wickwatch.functions.numeric import clamp, is_finite

MEAN_WINDOW = 20
SEASON = 24
MIN_AR_PAIRS = 3


def drift(closes: Column, step: Column) -> Column:
    """Extrapolate the line through the first and last close. Returns null if either is infinite."""
    first_close, last_close = closes[0], last(closes)
    num_intervals = greatest(size(closes) - 1, lit(1))
    return when(
        is_finite(first_close) & is_finite(last_close),
        last_close + step * (last_close - first_close) / num_intervals,
    )


def trailing_mean(values: Column, window: int = MEAN_WINDOW) -> Column:
    """Return the mean of the last `window` values, or of all values if there are fewer."""
    return mean(tail(values, window))


def seasonal(closes: Column, step: Column, season_length: int = SEASON) -> Column:
    """Return the seasonal naive forecast, or null with less than one full season of history."""
    return when(
        size(closes) >= season_length,
        closes[size(closes) - season_length + (step - 1) % season_length],
    )


def fit_ar1(closes: Column) -> Column:
    """Fit an AR(1) model by least squares and return a (phi, intercept) struct.

    Phi is clamped to [-1, 1] to prevent explosive forecasts. With too few pairs or constant lagged
    values, the model falls back to a random walk: phi 1 and intercept 0.
    """
    num_pairs = size(closes) - 1
    lagged = F.slice(closes, 1, num_pairs)
    targets = F.slice(closes, 2, num_pairs)

    def fit_least_squares(means: Column) -> Column:
        covariance = mean(
            zip_with(lagged, targets, lambda x, y: (x - means["x"]) * (y - means["y"]))
        )
        variance = mean(
            transform(lagged, lambda x: (x - means["x"]) * (x - means["x"]))
        )
        phi = clamp(try_divide(covariance, variance), -1.0, 1.0)
        return let(
            phi,
            lambda slope: record(phi=slope, intercept=means["y"] - slope * means["x"]),
        )

    can_fit = (num_pairs >= MIN_AR_PAIRS) & (array_min(lagged) < array_max(lagged))
    return when(
        can_fit, let(record(x=mean(lagged), y=mean(targets)), fit_least_squares)
    ).otherwise(record(phi=lit(1.0), intercept=lit(0.0)))


def ar1(model: Column, start: Column, step: Column) -> Column:
    """Forecast `step` steps ahead of `start` using a model from `fit_ar1`."""
    phi = model["phi"]
    geometric_sum = (
        when(phi == 1, step.cast("double"))
        .when(phi > 0, expm1(step * ln(phi)) / (phi - 1))
        .otherwise((F.pow(phi, step) - 1) / (phi - 1))
    )
    return F.pow(phi, step) * start + model["intercept"] * geometric_sum
