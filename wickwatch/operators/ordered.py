"""Skew-resistant window operators that never shuffle all rows of a key into one task.

A plain window sends all rows of a key to one task, and one series or instance may hold a third of a table.
These operators split each key's rows into time blocks and run windows within each block. Only a few rows per
block go through a second, small window that carries state across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    greatest,
    lead,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wickwatch.functions.columns import any_of

_BLOCK = "_block"
_CARRY = "_carry"


@dataclass(frozen=True)
class Ordering:
    """Window specification that partitions rows by `keys` and sorts them by `order`, ascending.

    `block` splits a key's rows into chunks that fit in one task. It must be non-decreasing in `order`.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column


def with_running_totals(
    rows: DataFrame, ordering: Ordering, **amounts: Column
) -> DataFrame:
    """Add a per-key running total for each named expression, up to and including the current row."""
    with_carry_df = _with_carry_rows(
        rows.withColumns(amounts), ordering, F.sum, list(amounts)
    )
    running_window = _block_window(ordering).rowsBetween(Window.unboundedPreceding, 0)
    return _drop_carry_rows(
        with_carry_df.withColumns(
            {name: F.sum(name).over(running_window) for name in amounts}
        )
    )


def with_preceding_max(
    rows: DataFrame, ordering: Ordering, **values: Column
) -> DataFrame:
    """Add a per-key running maximum for each named expression, excluding the current row."""
    with_carry_df = _with_carry_rows(
        rows.withColumns(values), ordering, F.max, list(values)
    )
    preceding_window = _block_window(ordering).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return _drop_carry_rows(
        with_carry_df.withColumns(
            {name: F.max(name).over(preceding_window) for name in values}
        )
    )


def with_row_number(
    rows: DataFrame, ordering: Ordering, row_number_col: str, count_col: str
) -> DataFrame:
    """Add the 1-based row number within each key and the key's total row count."""
    rows = rows.withColumn(_BLOCK, ordering.block)
    key_window = Window.partitionBy(*ordering.keys).orderBy(_BLOCK)
    carry_df = (
        rows.groupBy(*ordering.keys, _BLOCK)
        .count()
        .select(
            *ordering.keys,
            _BLOCK,
            F.sum("count")
            .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(row_number_col),
            (F.sum("count").over(_whole(key_window)) - col("count")).alias(count_col),
        )
        .filter(col(count_col) > 0)
    )
    with_carry_df = _union_carry_rows(
        rows.withColumns({row_number_col: lit(1), count_col: lit(1)}), carry_df
    )
    block_window = _block_window(ordering)
    counts = {
        row_number_col: F.sum(row_number_col).over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        count_col: F.sum(count_col).over(_whole(block_window)),
    }
    return _drop_carry_rows(with_carry_df.withColumns(counts))


def with_lag_lead(
    rows: DataFrame, ordering: Ordering, **shifts: tuple[str, int]
) -> DataFrame:
    """Add a lead column for each `name=(column, offset)`, or a lag column if the offset is negative.

    Intended for small offsets: rows within that distance of a block boundary are resolved in the second window.
    """
    max_offset = max(abs(offset) for _, offset in shifts.values())
    block_window = Window.partitionBy(*ordering.keys, _BLOCK).orderBy(*ordering.order)
    key_window = Window.partitionBy(*ordering.keys).orderBy(*ordering.order)

    def crosses_boundary(offset: int) -> Column:
        return lead(_BLOCK, offset).over(block_window).isNull()

    flagged_df = rows.withColumn(_BLOCK, ordering.block).withColumns(
        {
            "_edge": crosses_boundary(-max_offset) | crosses_boundary(max_offset),
            **{
                name: lead(column, offset).over(block_window)
                for name, (column, offset) in shifts.items()
            },
            **{
                f"_outside_{name}": crosses_boundary(offset)
                for name, (_, offset) in shifts.items()
            },
        }
    )
    resolved_cols = {
        name: when(
            col(f"_outside_{name}"), lead(column, offset).over(key_window)
        ).otherwise(col(name))
        for name, (column, offset) in shifts.items()
    }
    boundary_df = flagged_df.filter("_edge").withColumns(resolved_cols)
    return (
        flagged_df.filter(~col("_edge"))
        .unionByName(boundary_df)
        .select(*rows.columns, *shifts)
    )


def with_long_lag_lead(
    rows: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    shifts: Mapping[str, tuple[str, int]],
    block_rows: int = 16_384,
) -> DataFrame:
    """Like `with_lag_lead` for offsets of hundreds of rows. Requires gapless row numbers from `with_row_number`.

    Blocks are row number ranges, each padded with copies of the rows it needs from the two adjacent blocks.
    """
    offsets = [0, *(offset for _, offset in shifts.values())]
    row_number = col(row_number_col)
    first_block = floor(greatest(row_number - max(offsets), lit(0)) / block_rows)
    last_block = floor((row_number - min(offsets)) / block_rows)
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(row_number_col)
    return (
        rows.withColumn(_BLOCK, explode(sequence(first_block, last_block)))
        .withColumns(
            {
                name: lead(column, offset).over(block_window)
                for name, (column, offset) in shifts.items()
            }
        )
        .filter(col(_BLOCK) == floor(row_number / block_rows))
        .drop(_BLOCK)
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per key, with the 1-based rank in `place`.

    Up to the window group limit threshold, Spark keeps only `n` rows per key in each task before the shuffle.
    Above it, an extra pass over salted keys has the same effect.
    """
    conf = rows.sparkSession.conf

    def limit_per_group(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn("place", rank).filter(col("place") <= n)

    if n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        rows = limit_per_group(rows, *keys, pmod(xxhash64(*rows.columns), num_salts))
    return limit_per_group(rows, *keys)


def _with_carry_rows(
    rows: DataFrame,
    ordering: Ordering,
    agg_func: Callable[[str], Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Prepend to each block a carry row that aggregates all earlier blocks of the same key."""
    rows = rows.withColumn(_BLOCK, ordering.block)
    preceding_window = (
        Window.partitionBy(*ordering.keys)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        rows.groupBy(*ordering.keys, _BLOCK)
        .agg(*(agg_func(name).alias(name) for name in value_cols))
        .withColumns(
            {name: agg_func(name).over(preceding_window) for name in value_cols}
        )
        .filter(any_of(col(name).isNotNull() for name in value_cols))
    )
    return _union_carry_rows(rows, carry_df)


def _union_carry_rows(rows: DataFrame, carry_df: DataFrame) -> DataFrame:
    return rows.withColumn(_CARRY, lit(False)).unionByName(
        carry_df.withColumn(_CARRY, lit(True)), allowMissingColumns=True
    )


def _drop_carry_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(~col(_CARRY)).drop(_BLOCK, _CARRY)


def _block_window(ordering: Ordering) -> WindowSpec:
    return Window.partitionBy(*ordering.keys, _BLOCK).orderBy(
        desc(_CARRY), *ordering.order
    )


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
