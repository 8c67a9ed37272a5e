"""Jobs that analyse forecast benchmark runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from wickwatch.functions.columns import all_of, first_match, record
from wickwatch.functions.numeric import correlation, slope, work_units
from wickwatch.settings import DEFAULT_FORECAST
from wickwatch.sources.sinks import OutputFolder
from wickwatch.sources.tables import read_table

CONFIG_COLUMNS = ("input_length", "pred_length", "sample_count")

# The standard benchmark grid: every combination of these sizes.
STANDARD_GRID = {
    "input_length": (50, 100),
    "pred_length": (5, 10),
    "sample_count": (1, 3),
}

# Speedup thresholds above which an accelerator is rated "strong" and "clear", respectively.
STRONG_SPEEDUP = 5
CLEAR_SPEEDUP = 2

# Fallback model load time in seconds, used when no run measured it.
TYPICAL_LOAD_TIME = 60.0


def bench_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise each suite's runs per device, call mode and configuration, with a rollup over `all` configurations.

    Writes the table `bench_summary`, and `run_reports` with one line of JSON per timed run.
    """
    output = OutputFolder(spark, output_dir)
    runs = _read_runs(spark, input_dir)
    elapsed = col("elapsed")
    performance = {
        "elapsed": elapsed,
        "time_per_point": elapsed / col("pred_length"),
        "throughput": col("pred_length") / elapsed,
    }
    reports = runs.dropna(subset="elapsed").select(
        "run_id",
        "suite_id",
        struct("device", "call_mode", *CONFIG_COLUMNS).alias("configuration"),
        record(**performance).alias("performance"),
        "started_at",
    )
    output.write_json("run_reports", reports)
    summary = (
        runs.withColumn(
            "config", explode(array(concat_ws("x", *CONFIG_COLUMNS), lit("all")))
        )
        .groupBy("suite_id", "device", "call_mode", "config")
        .agg(
            count("*").alias("runs"),
            count_if(col("status") == "failed").alias("failed"),
            count(elapsed).alias("timed"),
            avg(elapsed).alias("mean_elapsed"),
            F.min(elapsed).alias("min_elapsed"),
            F.max(elapsed).alias("max_elapsed"),
            avg(performance["time_per_point"]).alias("mean_time_per_point"),
            avg(performance["throughput"]).alias("mean_throughput"),
        )
    )
    return output.table("bench_summary").overwrite(summary)


def bench_grid_coverage(
    spark: SparkSession,
    input_dir: str,
    *,
    grid: Mapping[str, Sequence[int]] = STANDARD_GRID,
) -> DataFrame:
    """Classify each grid cell as measured, failed or missing per suite and device, using service-mode runs.

    Suites can be compared only on cells that both measured. A cell is `failed` if it has runs but no valid timing,
    and `missing` if it has no runs.
    """

    def aggregate_cell(config: Mapping[str, int]) -> Column:
        matches_cell = (col("call_mode") == "service") & all_of(
            col(name) == size for name, size in config.items()
        )
        return record(
            **{name: lit(size) for name, size in config.items()},
            runs=count_if(matches_cell),
            best_elapsed=F.min(when(matches_cell, col("elapsed"))),
        )

    cells = array(
        *(aggregate_cell(dict(zip(grid, sizes))) for sizes in product(*grid.values()))
    )
    state = first_match(
        {"measured": col("best_elapsed").isNotNull(), "failed": col("runs") > 0},
        "missing",
    )
    return (
        _read_runs(spark, input_dir)
        .groupBy("suite_id", "device")
        .agg(cells.alias("cells"))
        .select("suite_id", "device", inline("cells"))
        .withColumn("state", state)
    )


def bench_device_speedup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each accelerator with the CPU on the same suite, call mode and configuration, and classify the speedup.

    Writes `device_comparisons` with one line of JSON per comparison.
    """
    is_cpu = col("device") == "cpu"
    seconds = col("device_seconds")
    config_window = Window.partitionBy("suite_id", "call_mode", *CONFIG_COLUMNS)
    speedup = F.round("speedup", 6)
    verdict_conditions = {
        "strong": speedup > STRONG_SPEEDUP,
        "clear": speedup > CLEAR_SPEEDUP,
        "limited": speedup.isNotNull(),
    }
    comparisons = (
        _read_runs(spark, input_dir)
        .dropna(subset="elapsed")
        .groupBy("suite_id", "device", "call_mode", *CONFIG_COLUMNS)
        .agg(avg("elapsed").alias("device_seconds"))
        .withColumn("throughput", col("pred_length") / seconds)
        .withColumn("cpu_seconds", F.max(when(is_cpu, seconds)).over(config_window))
        .filter(~is_cpu)
        .withColumn("speedup", col("cpu_seconds") / seconds)
        .withColumn("verdict", first_match(verdict_conditions))
    )
    documents = comparisons.select(
        "suite_id",
        struct("device", "call_mode", *CONFIG_COLUMNS).alias("configuration"),
        struct(
            "device_seconds", "throughput", "cpu_seconds", "speedup", "verdict"
        ).alias("performance"),
    )
    OutputFolder(spark, output_dir).write_json("device_comparisons", documents)
    return comparisons


def bench_service_overhead(
    spark: SparkSession, input_dir: str, *, call_counts: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Compare the service's per-call overhead with the time saved by loading the model only once.

    For each configuration timed in both call modes and each number of `calls`, `reload_total` is the time for that
    many direct runs that each load the model, and `preload_total` is one model load plus that many service calls.
    """

    def mean_seconds(mode: str) -> Column:
        return avg(when(col("call_mode") == mode, col("elapsed"))).alias(
            f"{mode}_seconds"
        )

    keys = ["suite_id", "device", *CONFIG_COLUMNS]
    direct_seconds, service_seconds, load_time, calls = map(
        col, ("direct_seconds", "service_seconds", "load_time", "calls")
    )
    return (
        _read_runs(spark, input_dir)
        .dropna(subset="elapsed")
        .groupBy(*keys)
        .agg(
            mean_seconds("direct"),
            mean_seconds("service"),
            coalesce(avg("model_load_time"), lit(TYPICAL_LOAD_TIME)).alias("load_time"),
        )
        .dropna()
        .withColumn("calls", explode(lit(list(call_counts))))
        .select(
            *keys,
            calls,
            direct_seconds,
            service_seconds,
            (100 * (service_seconds - direct_seconds) / direct_seconds).alias(
                "overhead_percent"
            ),
            ((service_seconds - direct_seconds) / service_seconds).alias(
                "overhead_share"
            ),
            (calls * (load_time + direct_seconds)).alias("reload_total"),
            (load_time + calls * service_seconds).alias("preload_total"),
        )
    )


def bench_cost_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regress elapsed time on work units per suite and device, and estimate the default request's latency.

    Work units are (input + horizon) * horizon * samples. The line is fitted by least squares to timed service-mode
    runs, and `r_squared` measures the goodness of fit on that machine.
    """
    work = work_units(*CONFIG_COLUMNS)
    seconds_per_unit = slope("elapsed", work)
    intercept = avg("elapsed") - seconds_per_unit * avg(work)
    default = DEFAULT_FORECAST
    default_work = work_units(
        lit(default.lookback), lit(default.pred_len), lit(default.sample_count)
    )
    return (
        _read_runs(spark, input_dir)
        .filter((col("call_mode") == "service") & col("elapsed").isNotNull())
        .groupBy("suite_id", "device")
        .agg(
            count("*").alias("runs"),
            seconds_per_unit.alias("seconds_per_unit"),
            intercept.alias("fixed_seconds"),
            (correlation("elapsed", work) ** 2).alias("r_squared"),
            (intercept + seconds_per_unit * default_work).alias("default_seconds"),
        )
        .filter(col("seconds_per_unit").isNotNull())
    )


def _read_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all runs, setting `elapsed` only for timed runs: those that succeeded with a positive elapsed time."""
    has_valid_timing = (col("status") == "success") & (col("elapsed_time") > 0)
    return read_table(spark, input_dir, "bench_runs").withColumn(
        "elapsed", when(has_valid_timing, col("elapsed_time"))
    )
