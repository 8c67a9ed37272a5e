"""Test trained and user-supplied models against brute-force reference implementations and held-out data."""

import math
from datetime import datetime, time, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, inline, lit

from tests.support import (
    assert_same_rows,
    assert_valid_candles,
    at,
    make_call,
    candle,
    load_candle_histories,
    make_instance,
    rows,
    fetch_sorted_sql_rows,
)
from wickwatch.functions import sampling
from wickwatch.functions.candles import VALUE_COLUMNS
from wickwatch.models.scoring import SeriesInput
from wickwatch.models.tokens import TokenModel, truncated_probabilities
from wickwatch.operators.history import filter_usable_candles
from wickwatch.plans import capacity, models
from wickwatch.settings import ForecastSettings
from wickwatch.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("scalable_writes")


@pytest.fixture(scope="module")
def series(sample_dir):
    return load_candle_histories(sample_dir)


def standardize_bars(bars):
    values = np.array([[bar[name] for name in VALUE_COLUMNS] for bar in bars])
    mean = values.mean(axis=0)
    std = values.std(axis=0) + 1e-5
    return np.clip((values - mean) / std, -5, 5), mean, std


def test_rolling_median_matches_brute_force(spark, sample_dir, series, output_dir):
    expected = []
    for series_id, bars in series.items():
        if len(bars) >= 10:
            z_scores, mean, std = standardize_bars(bars[-512:])
            for step in range(1, 121):
                z_scores = np.vstack([z_scores[-8:], np.median(z_scores[-9:], axis=0)])
                expected.append(
                    (series_id, step, *(mean + z_scores[-1] * std).tolist())
                )
    assert_same_rows(
        rows(models.forecast_user_model(spark, sample_dir, output_dir)),
        sorted(expected),
    )
    failed_series = rows(spark.read.parquet(f"{output_dir}/failed_series"), "series_id")
    assert failed_series == sorted(
        (series_id,) for series_id, bars in series.items() if len(bars) < 10
    )


def test_user_model_receives_times_and_parameters_and_failures_are_isolated(
    spark, tables, output_dir
):
    load_count = spark.sparkContext.accumulator(0)

    class Echo:
        def __init__(self):
            load_count.add(1)

        def predict(self, context, times, horizon, parameters):
            assert (
                horizon[0] - times[-1] == np.timedelta64(1, "h")
                and parameters["top_k"] == 7
            )
            if len(context) == 3:
                raise KeyError("three")
            return {4: np.zeros((1, 6)), 5: np.full((2, 6), np.nan)}.get(
                len(context), context[-2:]
            )

    lengths = {
        "raises": 3,
        "too few rows": 4,
        "not finite": 5,
        **{f"fine {n}": 2 for n in range(60)},
    }
    bars = [(key, n) for key, length in lengths.items() for n in range(length)]
    input_dir = tables.put(
        "candles",
        [candle(seq, at(hours=n), 1.0 + n, key) for seq, (key, n) in enumerate(bars)],
    )
    settings = ForecastSettings(pred_len=2, top_k=7)
    result = models.forecast_user_model(
        spark, input_dir, output_dir, load_model=Echo, settings=settings
    )
    assert_same_rows(rows(result, "step", "close"), [(1, 1.0)] * 60 + [(2, 2.0)] * 60)
    errors = dict(rows(spark.read.parquet(f"{output_dir}/failed_series")))
    assert (
        errors.keys() == {"raises", "too few rows", "not finite"}
        and errors["raises"] == "KeyError: 'three'"
    )
    assert load_count.value <= 8


def test_smoothing_fit_finds_optimal_alpha(spark, sample_dir, series):
    def apply_exponential_smoothing(volumes, alpha):
        level, squared_error_sum = volumes[0], 0.0
        for volume in volumes[1:]:
            squared_error_sum = squared_error_sum + (volume - level) ** 2
            level = level + alpha * (volume - level)
        return squared_error_sum, level

    result = rows(models.smoothing_fit(spark, sample_dir))
    assert [row[0] for row in result] == sorted(
        key for key, bars in series.items() if len(bars) >= 10
    )
    for series_id, context_rows, alpha, sse, next_volume in result:
        volumes = [bar["volume"] for bar in series[series_id][-400:]]
        assert context_rows == len(volumes)
        assert (sse, next_volume) == pytest.approx(
            apply_exponential_smoothing(volumes, alpha)
        )
        assert sse == pytest.approx(
            min(
                apply_exponential_smoothing(volumes, pct / 100)[0]
                for pct in range(1, 101)
            )
        )


def converged_kmeans_error(vectors, seed):
    rng = np.random.default_rng(seed)
    centroids = vectors[[rng.integers(len(vectors))]]
    while len(centroids) < 32:
        min_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                vectors[
                    rng.choice(len(vectors), p=min_distances / min_distances.sum())
                ],
            ]
        )
    codes = None
    while True:
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        if np.array_equal(codes, codes := distances.argmin(axis=1)):
            return distances.min(axis=1).sum()
        centroids = np.array(
            [vectors[codes == code].mean(axis=0) for code in np.unique(codes)]
        )


def test_codebook_error_is_close_to_converged_kmeans(
    spark, sample_dir, series, output_dir
):
    result = rows(models.candle_codebook(spark, sample_dir, output_dir))
    assert [row[:2] for row in result] == [
        (key, bar["ts"]) for key in sorted(series) for bar in series[key]
    ]
    vectors = np.vstack([standardize_bars(series[key])[0] for key in sorted(series)])
    codebook = spark.read.parquet(f"{output_dir}/codebook")
    centroids = np.array([row[1:] for row in rows(codebook, "code", *VALUE_COLUMNS)])
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    codes, errors = ([row[index] for row in result] for index in (2, 3))
    assert len(centroids) <= 32 and len(set(rows(codebook, "tokenizer_version"))) == 1
    assert np.allclose(errors, distances.min(axis=1), atol=1e-6)
    assert np.allclose(errors, distances[np.arange(len(codes)), codes], atol=1e-6)
    assert sum(errors) <= 1.1 * min(
        converged_kmeans_error(vectors, seed) for seed in range(5)
    )
    assert_same_rows(rows(models.candle_codebook(spark, sample_dir)), result)


def test_codebook_captures_rare_clusters(spark, tables):
    candles = [candle(n, at(n), 5.0, "flat") for n in range(60_000)]
    candles += [
        candle(70_000 + n, at(n), price, "rare")
        for n, price in enumerate([1.0, 2.0, 9.0])
    ]
    result = models.candle_codebook(spark, tables.put("candles", candles))
    assert result.select(
        count_distinct("code"), F.round(F.sum("squared_error"), 9)
    ).first() == (4, 0.0)


def test_pooled_model_matches_least_squares_fit_on_training_set(
    spark, sample_dir, series, output_dir
):
    train, test = [], []
    for series_id, bars in sorted(series.items()):
        returns = [
            None,
            *(math.log(b["close"] / a["close"]) for a, b in zip(bars, bars[1:])),
        ]
        for index in range(6, len(bars)):
            example = (
                series_id,
                bars[index]["ts"],
                returns[index],
                [1.0, *returns[index - 5 : index]],
            )
            (train if index + 1 <= 0.8 * len(bars) else test).append(example)
    weights = np.linalg.lstsq(
        [example[3] for example in train], [example[2] for example in train]
    )[0]
    expected = [(*example[:3], float(weights @ example[3])) for example in test]
    assert_same_rows(
        rows(models.pooled_return_model(spark, sample_dir, output_dir)), expected
    )
    report = spark.read.parquet(f"{output_dir}/return_model_error").first()
    assert report.zero_mse == pytest.approx(np.mean([row[2] ** 2 for row in expected]))
    assert report.model_mse == pytest.approx(
        np.mean([(row[2] - row[3]) ** 2 for row in expected])
    )
    assert (
        report.model_version
        == spark.read.parquet(f"{output_dir}/return_model").first().model_version
    )


@pytest.mark.parametrize("length, predicted", [(8, 0.0), (40, math.log(2))])
def test_pooled_model_handles_empty_or_constant_training_set(
    spark, tables, length, predicted
):
    input_dir = tables.put(
        "candles", [candle(n, at(minutes=n), 2.0**n) for n in range(length)]
    )
    result = rows(models.pooled_return_model(spark, input_dir), "predicted_return")
    assert result and all(value == pytest.approx(predicted) for (value,) in result)


def test_saved_token_model_scores_every_series_deterministically(
    spark, sample_dir, series, output_dir
):
    transitions = models.token_model_training(spark, sample_dir, output_dir)
    assert transitions.select(F.sum("observed")).first()[0] == sum(
        len(bars) - 1 for bars in series.values()
    )
    settings = ForecastSettings(pred_len=10, sample_count=20)
    result = models.pretrained_model_forecast(
        spark, sample_dir, model_dir=output_dir, settings=settings
    )
    actual = rows(result, "series_id", "step", "close")
    assert [row[:2] for row in actual] == [
        (key, step) for key in sorted(series) for step in range(1, 11)
    ]
    assert_same_rows(
        rows(
            models.token_model_forecast(
                spark, sample_dir, output_dir, settings=settings
            )
        ),
        rows(result),
    )
    forecasts_df = spark.read.parquet(f"{output_dir}/model_forecasts")
    assert_valid_candles(forecasts_df)
    ((model_version, tokenizer_version),) = set(
        rows(forecasts_df, "model_version", "tokenizer_version")
    )
    assert model_version.startswith(
        "code-transitions-"
    ) and tokenizer_version.startswith("codebook-")


def test_pretrained_model_forecast_requires_model_dir(spark, sample_dir):
    with pytest.raises(ValueError, match="model_dir"):
        models.pretrained_model_forecast(spark, sample_dir)


def test_token_model_samples_requested_path_count_independently_per_series():
    centroids = np.array([[0.0] * 6, [1.0] * 6])
    model = TokenModel(centroids, np.full((2, 2), 1e6))
    times = np.arange(9).astype("datetime64[s]")
    parameters = {"temperature": 1.0, "top_k": 0, "top_p": 1.0, "sample_count": 4097}
    inputs = [
        SeriesInput(centroids[codes], times[: len(codes)], times[7:], parameters)
        for codes in ([0], [1], [0, 1, 1])
    ]
    batch_forecasts = model.predict_many(inputs)
    for series_input, forecast in zip(inputs, batch_forecasts):
        assert np.array_equal(forecast, model.predict_many([series_input])[0])
        assert np.allclose(forecast * 4097, np.round(forecast * 4097)) and np.allclose(
            forecast, 0.5, atol=0.04
        )


def test_batch_prediction_isolates_failing_series(spark, tables, output_dir):
    call_count = spark.sparkContext.accumulator(0)

    class BatchModel:
        model_version, tokenizer_version = "together-2", "none-1"

        def predict_many(self, series):
            call_count.add(1)
            if any(len(series_input.context) == 2 for series_input in series):
                raise KeyError("two")
            return [series_input.context[-1:] for series_input in series]

    candles = [
        *(candle(n, at(), 1.0 + n, f"S{n}") for n in range(400)),
        candle(400, at(60), series_id="S7"),
    ]
    input_dir = tables.put("candles", candles)
    settings = ForecastSettings(pred_len=1)
    result = models.forecast_user_model(
        spark, input_dir, output_dir, load_model=BatchModel, settings=settings
    )
    assert_same_rows(
        rows(result, "series_id", "close"),
        sorted((f"S{n}", 1.0 + n) for n in range(400) if n != 7),
    )
    assert rows(spark.read.parquet(f"{output_dir}/failed_series")) == [
        ("S7", "KeyError: 'two'")
    ]
    forecasts_df = spark.read.parquet(f"{output_dir}/model_forecasts")
    assert set(rows(forecasts_df, "model_version", "tokenizer_version")) == {
        ("together-2", "none-1")
    }
    assert call_count.value <= spark.sparkContext.defaultParallelism + 2 * 9


@pytest.mark.parametrize("max_context", [12, 512])
def test_backfill_is_point_in_time_correct(spark, sample_dir, series, max_context):
    candles = (
        filter_usable_candles(read_table(spark, sample_dir, "candles"))
        .orderBy("feed_seq")
        .toArrow()
        .to_pylist()
    )
    expected = []
    for series_id, final_bars in series.items():
        series_bars = [bar for bar in candles if bar["series_id"] == series_id]
        for as_of in {
            datetime.combine(bar["received_at"], time()) + timedelta(days=1)
            for bar in series_bars
        }:
            snapshot = {
                bar["ts"]: bar for bar in series_bars if bar["received_at"] < as_of
            }
            if len(snapshot) >= 10:
                z_scores, mean, std = standardize_bars(
                    [snapshot[ts] for ts in sorted(snapshot)[-max_context:]]
                )
                actuals = [
                    bar["close"] for bar in final_bars if bar["ts"] > max(snapshot)
                ] + [None] * 2
                context_rows = len(z_scores)
                for step in (1, 2):
                    z_scores = np.vstack([z_scores, np.median(z_scores[-9:], axis=0)])
                    values = (mean + z_scores[-1] * std).tolist()
                    expected.append(
                        (
                            series_id,
                            as_of,
                            step,
                            max(snapshot),
                            context_rows,
                            *values,
                            actuals[step - 1],
                        )
                    )
    result = models.forecast_backfill(
        spark,
        sample_dir,
        settings=ForecastSettings(pred_len=2, max_context=max_context),
    )
    assert_same_rows(rows(result), sorted(expected))


def test_backfill_rerun_overwrites_only_requested_dates(spark, tables, output_dir):
    class Zero:
        def predict(self, context, times, horizon, parameters):
            return np.zeros((len(horizon), 6))

    candles = [candle(n, at(minutes=n), received_at=at(days=n // 5)) for n in range(15)]
    input_dir = tables.put("candles", candles)
    settings = ForecastSettings(pred_len=1)
    models.forecast_backfill(spark, input_dir, output_dir, settings=settings)
    assert rows(
        spark.read.parquet(f"{output_dir}/failed_nights"), "as_of", "context_rows"
    ) == [(datetime(2025, 3, 31), 5)]
    date_range = {"first_night": "2025-03-31", "last_night": "2025-04-01"}
    models.forecast_backfill(
        spark, input_dir, output_dir, load_model=Zero, settings=settings, **date_range
    )
    forecasts_df = spark.read.parquet(f"{output_dir}/backfilled_forecasts")
    assert rows(forecasts_df, "context_rows", "model_version") == [
        (5, "Zero"),
        (10, "Zero"),
        (15, "median"),
    ]
    assert spark.read.parquet(f"{output_dir}/failed_nights").count() == 0


def test_backfill_attaches_actual_close_to_each_step(spark, tables):
    candles = [
        candle(n, at(days=2 * n), 100.0 + n, received_at=at(days=2 * n))
        for n in range(30)
    ]
    result = models.forecast_backfill(
        spark, tables.put("candles", candles), settings=ForecastSettings(pred_len=7)
    )
    expected = [
        (at(days=2 * n), step, 100.0 + n + step if n + step < 30 else None)
        for n in range(9, 30)
        for step in range(1, 8)
    ]
    assert rows(result, "origin_ts", "step", "actual_close") == expected


def test_backfill_shuffle_records_do_not_grow_with_context_and_horizon(spark, tables):
    input_dir = tables.put(
        "candles",
        [candle(n, at(hours=6 * n), received_at=at(hours=6 * n)) for n in range(120)],
    )
    sc = spark.sparkContext

    def count_shuffle_records(**settings):
        sc.addJobTag(tag := f"backfill-{settings['pred_len']}")
        try:
            models.forecast_backfill(
                spark, input_dir, settings=ForecastSettings(**settings)
            )
        finally:
            sc.removeJobTag(tag)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        jobs = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
        stages = {
            stage
            for job in jobs
            for stage in tracker.getJobInfo(job).stageIds
            if tracker.getStageInfo(stage)
        }
        return sum(
            store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
        )

    assert (
        0
        < count_shuffle_records(max_context=512, pred_len=120)
        <= count_shuffle_records(max_context=10, pred_len=1)
    )


def test_token_model_outperforms_mean_baseline_on_held_out_candles(
    spark, tables, series
):
    eval_series = {key: bars for key, bars in series.items() if len(bars) >= 50}
    train_bars = [(key, bar) for key, bars in eval_series.items() for bar in bars[:-1]]
    candles = [
        {**bar, "series_id": key, "feed_seq": n, "received_at": at()}
        for n, (key, bar) in enumerate(train_bars)
    ]
    settings = ForecastSettings(pred_len=1, sample_count=200)
    result = models.token_model_forecast(
        spark, tables.put("candles", candles), settings=settings
    )
    model_error = baseline_error = 0.0
    for series_id, close in rows(result, "series_id", "close"):
        _, mean, std = standardize_bars(eval_series[series_id][-513:-1])
        model_error += abs(close - eval_series[series_id][-1]["close"]) / std[3]
        baseline_error += abs(mean[3] - eval_series[series_id][-1]["close"]) / std[3]
    assert model_error < 0.6 * baseline_error


@pytest.mark.parametrize(
    "controls",
    [(1.0, 0, 0.9), (0.7, 3, 0.9), (1.3, 0, 1.0), (0.0, 0, 0.9), (1.0, 0, 0.5)],
)
def test_spark_and_numpy_sampling_controls_match(spark, controls):
    counts = [5, 10, 0, 2, 2, 1]
    ranked = sorted(
        ((code, count) for code, count in enumerate(counts) if count),
        key=lambda entry: -entry[1],
    )
    df = spark.createDataFrame(
        [(ranked,)], "ranked array<struct<bin:int,observed:int>>"
    )
    truncated_df = df.select(
        inline(sampling.apply_sampling_controls(col("ranked"), *map(lit, controls)))
    )
    probs = truncated_probabilities(np.array([counts], dtype=float), *controls)[0]
    assert_same_rows(
        rows(truncated_df, "bin", "probability"),
        [(code, p) for code, p in enumerate(probs.tolist()) if p],
    )


def test_inference_time_model_is_as_accurate_as_per_device_linear_fit(
    spark, sample_dir, output_dir
):
    examples = fetch_sorted_sql_rows(
        sample_dir,
        """
        SELECT DISTINCT call_id, coalesce(device, 'unknown') AS device, call_id % 5 = 0 AS held_out, model_inference_ms,
            ln((input_rows::DOUBLE + pred_len) * pred_len * sample_count * coalesce(series_count, 1)) AS log_work
        FROM api_calls LEFT JOIN instances USING (instance_id)
        WHERE status_code = 200 AND model_inference_ms > 0 AND input_rows > 0 AND pred_len > 0 AND sample_count > 0
            AND coalesce(series_count, 1) > 0""",
    )
    result = rows(capacity.inference_time_model(spark, sample_dir, output_dir))
    assert [row[:4] for row in result] == [row[:4] for row in examples]
    reported_errors = dict(
        rows(
            spark.read.parquet(f"{output_dir}/inference_time_error"),
            "device",
            "mean_abs_log_error",
        )
    )
    for device in {row[1] for row in examples}:
        train, test = (
            np.array(
                [
                    (row[4], math.log(row[3]))
                    for row in examples
                    if row[1:3] == (device, held_out)
                ]
            )
            for held_out in (False, True)
        )
        baseline_error = np.abs(
            np.polyval(np.polyfit(*train.T, 1), test[:, 0]) - test[:, 1]
        ).mean()
        model_error = np.mean(
            [
                abs(math.log(row[4] / row[3]))
                for row in result
                if row[1:3] == (device, True)
            ]
        )
        assert model_error <= 1.001 * baseline_error and reported_errors[
            device
        ] == pytest.approx(model_error)


def test_device_without_training_data_falls_back_to_pooled_fit(spark, tables):
    request_params = {"pred_len": 10, "sample_count": 1}
    tables.put("instances", [make_instance(1)])
    calls = [
        make_call(1, input_rows=90, model_inference_ms=100.0, **request_params),
        make_call(2, input_rows=190, model_inference_ms=200.0, **request_params),
        make_call(
            5, input_rows=390, model_inference_ms=1.0, instance_id=2, **request_params
        ),
        make_call(6, input_rows=390, model_inference_ms=0.0, **request_params),
    ]
    result = capacity.inference_time_model(spark, tables.put("api_calls", calls))
    expected = [(1, "cpu", 100.0), (2, "cpu", 200.0), (5, "unknown", 400.0)]
    assert_same_rows(rows(result, "call_id", "device", "predicted_ms"), expected)
