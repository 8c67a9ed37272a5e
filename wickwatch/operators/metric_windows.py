"""Sliding windows over scraped samples: increases, latest values, extremes and quantiles at every tick.

A series is identified by `instance_id`, `name` and `labels`. A point is the maximum finite value of a series at a
timestamp. Samples pass through three representations:

* blocks: one row per series and `block` of about an hour, with its points in an array;
* tracks: the same rows, with one array per measure that has an element for each tick of the block;
* windows: one row per series and `tick`.

Names and labels are thus shuffled and processed once per block instead of once per sample, and a series of any
length is distributed over as many tasks as it has blocks. A block usually has a few hundred points. If sample counts
show that a block may be too large for an array, its series fall back to plain window functions and aggregates, which
produce the same tracks. Rows of arrays are wide and Python workers hold entire Arrow batches in memory, so batch
size is capped in bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    lit,
    map_from_entries,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from wickwatch.functions.clock import MINUTE, TICK, timestamp_to_tick, tick_to_timestamp
from wickwatch.functions.columns import record
from wickwatch.functions.metrics import sorted_labels
from wickwatch.functions.numeric import is_finite
from wickwatch.kernels.tracks import (
    MEASURES,
    quantile_tracks,
    row_slices,
    window_tracks,
)
from wickwatch.operators.grouping import gather
from wickwatch.operators.joins import lookup_join
from wickwatch.operators.points import point_windows, series_points
from wickwatch.session import limit_arrow_batches
from wickwatch.sources.sinks import materialise

WINDOW = 5 * MINUTE

# Block length in windows. Points in the last window (one in this many) are also replicated to the next block.
_WINDOWS_PER_BLOCK = 12

# Maximum number of samples per instance, metric and block to pack into arrays. Samples compress so well that even
# a small file can exceed this, so they are always counted.
MAX_PACKED_SAMPLES = 500_000


def series_tracks(
    samples: DataFrame,
    measures: Sequence[str],
    window: int = WINDOW,
    keep: Sequence[str] = (),
    shorter_increases: Mapping[str, int] | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute a track of each measure per series and block, over the `window` seconds up to and including each tick.

    Supported measures are `increase` and `resets` (both need two points), `points`, `max_value`, `avg_value`, and
    `latest` with its `age` in seconds. Values are not extrapolated to window boundaries. `shorter_increases` maps
    extra increase columns to their shorter window lengths. Pass precomputed `sample_counts` as `counts` to save a scan.
    """
    window_lengths = {**dict.fromkeys(measures, window), **(shorter_increases or {})}
    if any(
        length <= 0 or length % TICK or length > window
        for length in window_lengths.values()
    ):
        raise ValueError(
            f"windows must be positive multiples of {TICK} seconds, up to {window}"
        )
    if not measures or not set(measures) <= set(MEASURES):
        raise ValueError(f"choose measures from {', '.join(MEASURES)}")
    track_specs = {
        name: (name if name in measures else "increase", length // TICK)
        for name, length in window_lengths.items()
    }
    dense_metrics = _find_dense_metrics(
        sample_counts(samples, window=window) if counts is None else counts
    )
    if dense_metrics.isEmpty():
        return _packed_tracks(samples, track_specs, window, keep)
    flagged_samples = lookup_join(
        samples, materialise(dense_metrics), ["instance_id", "name"], "ts"
    )
    packed_df = _packed_tracks(
        flagged_samples.filter(col("dense").isNull()), track_specs, window, keep
    )
    return packed_df.unionByName(
        _dense_tracks(flagged_samples.filter("dense"), track_specs, window, keep)
    )


def sum_tracks(
    tracks: DataFrame, keys: Sequence[str], measure: str, window: int = WINDOW
) -> DataFrame:
    """Sum a measure's tracks element-wise per `keys` and block, with partial aggregation before the shuffle."""
    sums = ", ".join(
        f"sum(get({measure}, {position}))"
        for position in range(_ticks_per_block(window))
    )
    return tracks.groupBy(*keys, "block").agg(expr(f"array({sums})").alias(measure))


def collect_buckets(bound_col: str, track: str) -> Column:
    """Aggregate the bucket series of a histogram into an array of (le, counts), sorted by ascending upper bound."""
    bucket = record(le=col(bound_col), counts=col(track))
    return sort_array(
        collect_list(when(col(bound_col).isNotNull() & col(track).isNotNull(), bucket))
    )


def with_quantiles(
    histograms: DataFrame, quantiles: Mapping[str, float], window: int = WINDOW
) -> DataFrame:
    """Add a `total` track and one track per named quantile, computed from `buckets` (see `collect_buckets`).

    A quantile is interpolated within the first bucket that reaches it, and never exceeds the largest finite bound.
    Buckets scraped at slightly different times may not be cumulative, so a running maximum makes the counts monotonic.
    """
    limit_arrow_batches(histograms.sparkSession)
    num_ticks, quantiles = _ticks_per_block(window), dict(quantiles)

    @arrow_udf(_tracks_schema(["total", *quantiles]))
    def estimate_quantiles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for buckets in batches:
            for row_slice in row_slices(
                (buckets.value_lengths().to_numpy() + 1) * num_ticks
            ):
                yield quantile_tracks(buckets[row_slice], num_ticks, quantiles)

    return histograms.withColumn("quantiles", estimate_quantiles("buckets")).select(
        *histograms.columns, "quantiles.*"
    )


def explode_ticks(
    tracks: DataFrame, measures: Sequence[str], **series_cols: Column
) -> DataFrame:
    """Explode tracks into one row per `tick` with each measure's value, dropping ticks where all measures are null.

    `series_cols` are additional series-level columns, computed before the explode.
    """
    position = col("_position")
    return (
        tracks.withColumns({**series_cols, "tick": timestamp_to_tick("block")})
        .select("*", posexplode_outer(coalesce(*measures)).alias("_position", "_entry"))
        .withColumns(
            {
                "tick": col("tick") + position,
                **{name: get(name, position) for name in measures},
            }
        )
        .filter(coalesce(*measures).isNotNull())
        .drop("_position", "_entry")
    )


def series_windows(
    samples: DataFrame,
    measures: Sequence[str],
    window: int = WINDOW,
    keep: Sequence[str] = (),
    **series_cols: Column,
) -> DataFrame:
    """Return one row per series and tick by applying `series_tracks` and then `explode_ticks`."""
    return explode_ticks(
        series_tracks(samples, measures, window, keep), measures, **series_cols
    )


def sum_metric(measure: str, name: str, condition: Column | None = None) -> Column:
    """Sum a measure over the series of metric `name` that match `condition`. The sum is null if none has a value."""
    matches_name = col("name") == name
    return F.sum(
        when(
            matches_name if condition is None else matches_name & condition,
            col(measure),
        )
    )


def sample_counts(
    samples: DataFrame, *extra_keys: str, window: int = WINDOW
) -> DataFrame:
    """Count samples per instance, metric and block, without reading labels or values."""
    return samples.groupBy(
        "instance_id", *extra_keys, "name", _block_period(window)
    ).count()


def _find_dense_metrics(counts: DataFrame) -> DataFrame:
    """Return the (instance, metric) pairs that exceed `MAX_PACKED_SAMPLES` in any block."""
    return (
        counts.groupBy("instance_id", "name", "window")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > MAX_PACKED_SAMPLES)
        .select("instance_id", "name", lit(True).alias("dense"))
        .distinct()
    )


def _packed_tracks(
    samples: DataFrame,
    track_specs: Mapping[str, tuple[str, int]],
    window: int,
    keep: Sequence[str],
) -> DataFrame:
    """Compute sliding windows over an array of each block's points plus the last window of the previous block.

    Rows are deduplicated before the shuffle.
    """
    limit_arrow_batches(samples.sparkSession)
    keys = ["instance_id", *keep, "name", "labels", "block"]
    num_ticks = _ticks_per_block(window)

    @arrow_udf(_tracks_schema(track_specs))
    def compute_tracks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for points, block in batches:
            for row_slice in row_slices(points.value_lengths().to_numpy() + num_ticks):
                yield window_tracks(
                    points[row_slice], block[row_slice], num_ticks, track_specs
                )

    target_blocks = when(col("lent"), array("period.start", "period.end")).otherwise(
        array("period.start")
    )
    block_samples = (
        samples.filter(is_finite("value"))
        .withColumns({"labels": sorted_labels(), "period": _block_period(window)})
        .withColumn(
            "lent", F.window("ts", f"{window} seconds")["end"] == col("period.end")
        )
        .withColumn("block", explode(target_blocks))
    )
    return (
        gather(
            block_samples, keys, points=sort_array(collect_set(struct("ts", "value")))
        )
        .withColumns(
            {
                "labels": map_from_entries("labels"),
                "tracks": compute_tracks("points", "block"),
            }
        )
        .select(*keys, "tracks.*")
    )


def _dense_tracks(
    samples: DataFrame,
    track_specs: Mapping[str, tuple[str, int]],
    window: int,
    keep: Sequence[str],
) -> DataFrame:
    """Compute the window aggregates first and collect only the results, one per tick in each block."""
    keys = ["instance_id", *keep, "name", "labels", "block"]
    num_ticks = _ticks_per_block(window)
    windows = (
        point_windows(series_points(samples, keep), track_specs)
        .withColumn("ts", tick_to_timestamp("tick"))
        .withColumn("block", _block_period(window)["start"])
    )
    results_by_position = map_from_entries(
        collect_list(
            struct(col("tick") - timestamp_to_tick("block"), struct(*track_specs))
        )
    )
    ordered_results = transform(
        sequence(lit(0), lit(num_ticks - 1)),
        lambda position: try_element_at("found", position),
    )
    return (
        gather(windows, keys, found=results_by_position)
        .withColumns({"labels": map_from_entries("labels"), "found": ordered_results})
        .select(*keys, *(f"found.{name}" for name in track_specs))
    )


def _block_period(window: int) -> Column:
    return F.window("ts", f"{window * _WINDOWS_PER_BLOCK} seconds")


def _ticks_per_block(window: int) -> int:
    return window * _WINDOWS_PER_BLOCK // TICK


def _tracks_schema(names: Iterable[str]) -> str:
    return f"struct<{', '.join(f'{name}: array<double>' for name in names)}>"
