"""Split a stored table into incremental loads in arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, lit, percentile_approx

DEFAULT_LOADS = 3


def split_loads(df: DataFrame, arrival_col: str, num_loads: int) -> list[Column]:
    """Return ordered filters that split `df` into at most `num_loads` ranges of `arrival_col` with similar row counts.

    `arrival_col` must not contain nulls, and rows with the same value stay in the same load. Bounds are collected
    as strings to avoid time zone conversion.
    """
    if num_loads < 1:
        raise ValueError(f"loads must be at least 1, not {num_loads}")
    column = col(arrival_col)
    data_type = df.schema[arrival_col].dataType
    quantiles = percentile_approx(
        arrival_col, [i / num_loads for i in range(1, num_loads + 1)], 100 * num_loads
    )
    upper_bounds = (
        df.select(array_distinct(quantiles).cast("array<string>")).first()[0] or []
    )
    conditions, after_previous_bound = [], lit(True)
    for upper_bound in upper_bounds[:-1]:
        bound = lit(upper_bound).cast(data_type)
        conditions.append(after_previous_bound & (column <= bound))
        after_previous_bound = column > bound
    return [*conditions, after_previous_bound]
