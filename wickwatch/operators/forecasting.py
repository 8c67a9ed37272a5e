"""Forecasting whole candles for many series at once.

The input has one row per series, or per request item, with the columns

* `candles`: its context, oldest first, as structs of the six values;
* `horizon`: the times to forecast;
* `parameters`: its sampling parameters.

Both arrays are bounded, so every forecast is computed inside its row. Only a row that asks for very many paths is
spread over several tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wickwatch.functions import forecasters, sampling
from wickwatch.functions.arrays import one_based_range, last, mean, tail
from wickwatch.functions.candles import PRICE_COLUMNS, SIZE_COLUMNS
from wickwatch.functions.columns import alias_columns, let
from wickwatch.functions.numeric import clamp, is_finite
from wickwatch.functions.paths import summarize_growth_paths
from wickwatch.operators.barrier import compute_once
from wickwatch.settings import ForecastSettings

TOKENIZER_VERSION = f"return-bins-{sampling.BINS_PER_UNIT}"

# Rows that request more than PATHS_PER_SHARD paths are split into at most MAX_SHARDS shards.
PATHS_PER_SHARD = 4096
MAX_SHARDS = 1024

_MIN_PRICE = 5e-324
_MAX_VALUE = sys.float_info.max


def _forecast_ar1(closes: Column, steps: Column) -> Column:
    return let(
        forecasters.fit_ar1(closes),
        lambda model: transform(
            one_based_range(steps),
            lambda step: forecasters.ar1(model, last(closes), step),
        ),
    )


# Each method maps an array of closes and a step count to an array of forecast closes.
_CLOSED_FORM_METHODS: dict[str, Callable[[Column, Column], Column]] = {
    "last": lambda closes, steps: array_repeat(last(closes), steps),
    "mean": lambda closes, steps: array_repeat(
        forecasters.trailing_mean(closes), steps
    ),
    "drift": lambda closes, steps: transform(
        one_based_range(steps), lambda step: forecasters.drift(closes, step)
    ),
    "seasonal": lambda closes, steps: transform(
        one_based_range(steps), lambda step: forecasters.seasonal(closes, step)
    ),
    "ar1": _forecast_ar1,
}
METHODS = (*_CLOSED_FORM_METHODS, "expected", "sampled")


def forecast_closes(
    series: DataFrame,
    output_col: str,
    method: str,
    steps: Column,
    seed: int,
    needs_sharding: bool,
) -> DataFrame:
    """Forecast the next `steps` closes from the `closes` and `parameters` columns into the array `output_col`.

    An element is null where the method cannot produce a forecast. `sampled` averages `sample_count` random paths,
    seeded by the closes so that identical inputs get identical forecasts. `expected` computes the expected value
    without sampling. `needs_sharding` indicates whether any row requests more than `PATHS_PER_SHARD` paths.
    """
    if method not in METHODS:
        raise ValueError(
            f"unknown forecast method {method!r}; choose from {', '.join(METHODS)}"
        )
    closes = col("closes")
    parameters = col("parameters")
    distribution = col("_distribution")
    if method in _CLOSED_FORM_METHODS:
        return series.withColumn(
            output_col, _CLOSED_FORM_METHODS[method](closes, steps)
        )

    sampling_args = [
        coalesce(parameters["temperature"], lit(1.0)),
        parameters["top_k"],
        parameters["top_p"],
    ]
    series = compute_once(
        series, _distribution=sampling.return_distribution(closes, *sampling_args)
    )
    if method == "expected":
        factor = sampling.expected_growth_factor(distribution)
        powers = let(
            factor,
            lambda base: transform(
                one_based_range(steps), lambda step: F.pow(base, step)
            ),
        )
        growth_df = series.withColumn(output_col, powers)
    else:
        growth_df = _with_mean_growth(
            series, output_col, xxhash64(lit(seed), closes), steps, needs_sharding
        )
    return growth_df.withColumn(
        output_col, transform(output_col, lambda growth: last(closes) * growth)
    ).drop("_distribution")


def forecast_candles(
    inputs: DataFrame, keep: Sequence[str], settings: ForecastSettings
) -> DataFrame:
    """Return one valid, finite candle per input and horizon timestamp: `keep`, step, ts, the six values and versions.

    Closes come from the configured method and fall back to the last observed close. Each candle opens at the
    previous close and uses the mean wick ratios, volume and amount of the most recent context candles.
    """
    context = tail(col("candles"), settings.max_context)
    recent_candles = tail(context, forecasters.MEAN_WINDOW)

    def mean_ratio(ratio_fn: Callable[[Column], Column]) -> Column:
        ratios = transform(recent_candles, ratio_fn)
        return mean(
            transform(
                ratios, lambda value: when(is_finite(value), value).otherwise(1.0)
            )
        )

    def mean_size(name: str) -> Column:
        return clamp(
            mean(
                transform(recent_candles[name], lambda size: coalesce(size, lit(0.0)))
            ),
            0.0,
            _MAX_VALUE,
        )

    features_df = compute_once(
        inputs,
        closes=context["close"],
        upper=mean_ratio(
            lambda candle: candle["high"] / greatest(candle["open"], candle["close"])
        ),
        lower=mean_ratio(
            lambda candle: candle["low"] / least(candle["open"], candle["close"])
        ),
        **{name: mean_size(name) for name in SIZE_COLUMNS},
    )
    last_close = last(col("closes"))
    path = transform(
        concat(array(last_close), "forecast"),
        lambda close: _clamp_price(coalesce(close, last_close)),
    )
    oversized_df = inputs.filter(col("parameters.sample_count") > PATHS_PER_SHARD)
    needs_sharding = settings.method == "sampled" and oversized_df.count() > 0
    forecast_df = forecast_closes(
        features_df,
        "forecast",
        settings.method,
        F.size("horizon"),
        settings.seed,
        needs_sharding,
    )
    paths_df = forecast_df.withColumn("path", path)
    position = col("pos")
    open_price = col("path")[position]
    close_price = col("path")[position + 1]
    body_top = greatest(open_price, close_price)
    body_bottom = least(open_price, close_price)
    candle = {
        "open": open_price,
        "high": greatest(body_top, _clamp_price(body_top * col("upper"))),
        "low": least(body_bottom, _clamp_price(body_bottom * col("lower"))),
        "close": close_price,
    }
    versions = {
        "model_version": lit(settings.method),
        "tokenizer_version": lit(
            TOKENIZER_VERSION if settings.method not in _CLOSED_FORM_METHODS else None
        ).cast("string"),
    }
    return paths_df.select("*", posexplode("horizon").alias("pos", "ts")).select(
        *keep,
        (position + 1).alias("step"),
        "ts",
        *alias_columns(candle),
        *SIZE_COLUMNS,
        *alias_columns(versions),
    )


def repair_candles(forecasts: DataFrame) -> DataFrame:
    """Clamp finite, independently predicted values: prices > 0, sizes >= 0, and high and low enclosing the body."""
    prices = {name: _clamp_price(col(name)) for name in PRICE_COLUMNS}
    sizes = {name: clamp(col(name), 0.0, _MAX_VALUE) for name in SIZE_COLUMNS}
    body = prices["open"], prices["close"]
    wicks = {
        "high": greatest(prices["high"], *body),
        "low": least(prices["low"], *body),
    }
    return forecasts.withColumns(prices | sizes | wicks)


def explode_steps(inputs: DataFrame, steps: int) -> DataFrame:
    """Explode each row into one row per `step` from 1 to `steps`."""
    return inputs.withColumn("step", explode(one_based_range(steps)))


def explode_horizon(inputs: DataFrame) -> DataFrame:
    """Explode `horizon` into one row per timestamp `ts`, with a one-based `step`."""
    return inputs.select("*", posexplode("horizon").alias("step", "ts")).withColumn(
        "step", col("step") + 1
    )


def _with_mean_growth(
    series: DataFrame,
    output_col: str,
    seed: Column,
    steps: Column,
    needs_sharding: bool,
) -> DataFrame:
    """Add the mean growth of `sample_count` paths sampled from `_distribution`. The path count is never capped."""
    distribution = col("_distribution")
    shard_id = col("_share")
    num_paths = greatest(col("parameters.sample_count"), lit(1.0)).cast("long")
    mean_growth = summarize_growth_paths(distribution, seed, num_paths, steps)["mean"]
    is_oversized = num_paths > PATHS_PER_SHARD
    if not needs_sharding:
        return series.withColumn(output_col, mean_growth)

    row = struct(*series.columns)
    num_shards = least(ceil(num_paths / PATHS_PER_SHARD), lit(MAX_SHARDS))
    shard_size = call_function("div", num_paths + shard_id - 1, num_shards)
    shard_growth = summarize_growth_paths(
        distribution, xxhash64(seed, shard_id), shard_size, steps
    )["mean"]
    # Only the first shard carries the input row. Shards are summed in order to keep the float result deterministic.
    shard_results = (
        series.filter(is_oversized)
        .withColumn("_share", explode(sequence(lit(1), num_shards)))
        .repartition(
            int(series.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            seed,
            shard_id,
        )
        .select(
            xxhash64(row).alias("input"),
            when(shard_id == 1, row).alias("row"),
            struct(
                shard_id,
                (shard_size / num_paths).alias("weight"),
                shard_growth.alias("growth"),
            ).alias("part"),
        )
        .groupBy("input")
        .agg(
            first("row", ignorenulls=True).alias("row"),
            sort_array(collect_list("part")).alias("parts"),
        )
    )

    def add_weighted_growth(acc: Column, shard: Column) -> Column:
        return zip_with(
            acc,
            shard["growth"],
            lambda total, growth: zeroifnull(total) + growth * shard["weight"],
        )

    weighted_mean = aggregate(
        "parts", array().cast("array<double>"), add_weighted_growth
    )
    return (
        series.filter(~is_oversized)
        .withColumn(output_col, mean_growth)
        .unionByName(shard_results.select("row.*", weighted_mean.alias(output_col)))
    )


def _clamp_price(value: Column) -> Column:
    return clamp(value, _MIN_PRICE, _MAX_VALUE)
