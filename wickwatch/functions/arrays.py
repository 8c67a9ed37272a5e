"""Column expressions for small arrays, such as a request's timestamps or a series' context window."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    try_element_at,
)

from wickwatch.functions.columns import let


def last(values: Column) -> Column:
    """Return the last element, or null if the array is empty."""
    return try_element_at(values, lit(-1))


def tail(values: Column, count: int) -> Column:
    """Return the last `count` elements, or the whole array if it is shorter."""
    return F.slice(values, greatest(size(values) - count + 1, lit(1)), count)


def one_based_range(count: int | Column) -> Column:
    """Return the array `[1, 2, ..., count]`. `count` must be positive."""
    return sequence(lit(1), lit(count))


def map_adjacent_pairs(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(current, previous)` to each pair of adjacent elements."""
    return transform(
        F.slice(values, 2, size(values)),
        lambda value, index: func(value, values[index]),
    )


def mean(values: Column) -> Column:
    """Return the mean of a non-empty array, dividing before summing so that large finite values do not overflow."""
    return let(
        values, lambda arr: aggregate(arr, lit(0.0), lambda acc, x: acc + x / size(arr))
    )


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Uses a Hillis-Steele scan, doubling the offset on each pass. Appending the sums one at a time would copy the
    array for every element.
    """

    def add_shifted(sums: Column, offset: Column) -> Column:
        return transform(
            sums,
            lambda total, index: coalesce(total + get(sums, index - offset), total),
        )

    def scan(arr: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(size(arr), lit(1))).cast("int"))
        return aggregate(
            transform(passes, lambda exponent: F.pow(2, exponent).cast("int")),
            arr,
            add_shifted,
        )

    return let(values, scan)
