"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wickwatch.functions.clock import period, seconds
from wickwatch.functions.columns import any_of
from wickwatch.functions.numeric import GIGABYTE, MEGABYTE
from wickwatch.operators.sizing import estimated_bytes
from wickwatch.sources.sinks import materialise

BROADCAST_LIMIT_BYTES = 16 * MEGABYTE

# Keys with more rows than this are salted. MAX_SALTED_KEYS caps their number to bound the broadcast size.
ROWS_PER_SHARE = 1_000_000
MAX_SALTED_KEYS = 100_000

# A stream cannot be counted up front, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 16

# Below this input size, no time block can be large enough to justify a skew detection pass.
HEAVY_BLOCK_MIN_BYTES = 4 * GIGABYTE


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    spread_by: str,
    how: str = "left",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join (`left` or `inner`) a lookup table that has at most one row per key.

    Broadcasts the lookup table if its file size is within `broadcast_limit`, and otherwise falls back to
    `salted_join`. `facts` may be a streaming DataFrame.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if estimated_bytes(lookup) <= broadcast_limit:
        return facts.join(broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, spread_by, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join (`left` or `inner`) two large DataFrames where only `facts` has skewed keys; see `salt_skewed_keys`."""
    if facts.isStreaming:
        salted_facts = facts.withColumn(
            "_share", pmod(xxhash64(spread_by), STREAM_SALT_BUCKETS)
        )
        replicated_lookup = lookup.withColumn(
            "_share", explode(sequence(lit(0), lit(STREAM_SALT_BUCKETS - 1)))
        )
    else:
        salted_facts, replicated_lookup = salt_skewed_keys(
            facts, lookup, keys, spread_by
        )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, "_share"], how
    ).drop("_share")


def salt_skewed_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column `_share` to both sides. Including it in the join keys keeps every group of fact rows small.

    Fact rows are first counted per key. Rows with a skewed key are assigned to salt buckets by hashing `spread_by`,
    and only the lookup rows for skewed keys are replicated across buckets.
    """
    keys = list(keys)
    bucket_counts = facts.groupBy(*keys).agg(
        ceil(count("*") / ROWS_PER_SHARE).alias("_shares")
    )
    skewed_keys = broadcast_heavy_hitters(
        bucket_counts.filter(col("_shares") > 1), "_shares", MAX_SALTED_KEYS
    )
    num_buckets = coalesce("_shares", lit(1))
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = any_of(col(key).isNull() for key in keys)
    salt = when(has_null_key, xxhash64(spread_by)).otherwise(
        pmod(xxhash64(spread_by), num_buckets)
    )
    salted_facts = facts.join(skewed_keys, keys, "left").withColumn("_share", salt)
    replicated_lookup = lookup.join(skewed_keys, keys, "left").withColumn(
        "_share", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_facts.drop("_shares"), replicated_lookup.drop("_shares")


def broadcast_heavy_hitters(df: DataFrame, weight_col: str, max_rows: int) -> DataFrame:
    """Broadcast the rows that hold at least 1 / `max_rows` of the total weight.

    Weights must be positive, which guarantees that at most `max_rows` rows qualify.
    """
    materialised_df = materialise(df)
    total_weight = materialised_df.select(F.sum(weight_col)).first()[0] or 0
    return broadcast(materialised_df.filter(col(weight_col) >= total_weight / max_rows))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_order: Sequence[str],
    tolerance: int,
    forward: bool = False,
    spread_by: str | None = None,
) -> DataFrame:
    """Join each left row to the nearest right row with the same key, as a struct `match` (null if unmatched).

    The match is the last right row at or before the left row's time, or with `forward` the first at or after
    it, within `tolerance` seconds. `right_order` is the right time column followed by any tie-breakers.

    To avoid generating row pairs, both sides are unioned and sorted within time blocks. Right rows near a block
    boundary are replicated to the adjacent block. If the left side is much denser, pass one of its columns as
    `spread_by` to salt its skewed blocks.
    """
    block_seconds = 4 * tolerance
    right_time = col(right_order[0])
    tolerance_bound = (
        right_time - seconds(tolerance) if forward else right_time + seconds(tolerance)
    )
    tagged_right = right.select(
        *keys,
        right_time.alias("_time"),
        lit(True).alias("_offer"),
        struct(*(name for name in right.columns if name not in keys)).alias("match"),
        explode(
            sequence(
                period(right_time, block_seconds),
                period(tolerance_bound, block_seconds),
            )
        ).alias("_block"),
    )
    tagged_left = left.withColumns(
        {
            "_time": col(left_time),
            "_offer": lit(False),
            "_block": period(left_time, block_seconds),
        }
    )
    partition_keys = [*keys, "_block"]
    if spread_by and estimated_bytes(left) >= HEAVY_BLOCK_MIN_BYTES:
        tagged_left, tagged_right = salt_skewed_keys(
            tagged_left, tagged_right, partition_keys, spread_by
        )
        partition_keys.append("_share")
    direction = desc if forward else asc
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(
            direction("_time"),
            desc("_offer"),
            *(direction(f"match.{name}") for name in right_order[1:]),
        )
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_tolerance = F.abs(col("match")[right_order[0]] - col(left_time)) <= seconds(
        tolerance
    )
    return (
        tagged_left.unionByName(tagged_right, allowMissingColumns=True)
        .withColumn("match", last("match", ignorenulls=True).over(preceding_window))
        .filter(~col("_offer"))
        .select(*left.columns, when(within_tolerance, col("match")).alias("match"))
    )
