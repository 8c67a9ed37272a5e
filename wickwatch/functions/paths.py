"""Price paths sampled from a `return_distribution`. Results are deterministic for a given seed.

These UDFs run in Python workers, so they cannot be used inside a higher-order function's lambda.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

from wickwatch.kernels.paths import average_paths, draw_paths


def simulate_growth_paths(
    distribution: Column, seed: Column, num_paths: Column | int, num_steps: Column | int
) -> Column:
    """Return arrays of sampled `bins` and cumulative price `growth` factors, with the paths concatenated."""
    simulate_udf = arrow_udf(draw_paths, "bins array<int>, growth array<double>")
    return simulate_udf(distribution, seed, lit(num_paths), lit(num_steps))


def summarize_growth_paths(
    distribution: Column, seed: Column, num_paths: Column | int, num_steps: Column | int
) -> Column:
    """Return arrays of per-step `mean`, `least` and `greatest` growth over the paths from `simulate_growth_paths`."""
    summarize_udf = arrow_udf(
        average_paths, "mean array<double>, least array<double>, greatest array<double>"
    )
    return summarize_udf(distribution, seed, lit(num_paths), lit(num_steps))
