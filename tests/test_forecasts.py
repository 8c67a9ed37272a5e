"""Test invariants and statistical properties of stored-series forecasts with random or implementation-defined output."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.support import (
    assert_matches_sql,
    assert_valid_candles,
    at,
    candle,
    load_candle_histories,
    rows,
    fetch_sorted_sql_rows,
)
from wickwatch.operators.history import history
from wickwatch.plans import forecasts
from wickwatch.plans.forecasts_sql import SAMPLING_DISTRIBUTION
from wickwatch.settings import ForecastSettings
from wickwatch.sources.tables import read_table


@pytest.fixture(scope="module")
def distributions(sample_dir):
    """Map each series ID to its bin sampling probabilities, in descending order of probability."""
    probabilities = defaultdict(dict)
    query = f"SELECT series_id, bin_rank, bin, probability FROM ({SAMPLING_DISTRIBUTION}) WHERE setting = 'default'"
    for series_id, _, bin_value, probability in fetch_sorted_sql_rows(
        sample_dir, query
    ):
        probabilities[series_id][bin_value] = probability
    return probabilities


def expected_value(distribution, func):
    return sum(
        probability * func(bin_value) for bin_value, probability in distribution.items()
    )


def test_sampled_paths_follow_sampling_distribution(spark, sample_dir, distributions):
    paths = rows(forecasts.sampled_paths(spark, sample_dir))
    assert len(paths) == len(distributions) * 5 * 120
    last_closes = {
        series_id: bars[-1]["close"]
        for series_id, bars in load_candle_histories(sample_dir).items()
    }
    for previous, (series_id, _, step, last_close, bin_value, close) in zip(
        [None, *paths], paths
    ):
        assert (
            bin_value in distributions[series_id]
            and last_close == last_closes[series_id]
        )
        assert close == pytest.approx(
            (last_close if step == 1 else previous[-1]) * math.exp(bin_value / 1000),
            rel=1e-12,
        )
    for statistic in (lambda _, b: b, lambda dist, b: b == next(iter(dist))):
        means = {
            key: expected_value(dist, lambda b: statistic(dist, b))
            for key, dist in distributions.items()
        }
        second_moment_sum = sum(
            expected_value(dist, lambda b: statistic(dist, b) ** 2)
            for dist in distributions.values()
        )
        stddev = math.sqrt(
            600 * (second_moment_sum - sum(mean**2 for mean in means.values()))
        )
        observed = sum(statistic(distributions[row[0]], row[4]) for row in paths)
        assert abs(observed - 600 * sum(means.values())) <= 5 * stddev


def test_sampled_paths_are_independent_of_other_series(spark, tables):
    series_candles = [candle(n, at(minutes=n), 100.0 + n % 7) for n in range(40)]
    baseline_rows = rows(
        forecasts.sampled_paths(spark, tables.put("candles", series_candles))
    )
    other_candles = [
        candle(100 + n, at(minutes=n), 50.0 + n % 3, "B") for n in range(9)
    ] + [candle(200, at(), 1.0, "lone")]
    combined_df = forecasts.sampled_paths(
        spark,
        tables.put("candles", other_candles + series_candles[::-1] + series_candles),
    )
    assert rows(combined_df.filter("series_id = 'A'")) == baseline_rows
    assert set(rows(combined_df, "series_id")) == {("A",), ("B",)}
    assert (
        len(
            {
                tuple(row[4] for row in baseline_rows if row[1] == sample_no)
                for sample_no in range(1, 6)
            }
        )
        == 5
    )


def test_averaged_forecast_is_close_to_expected_value(spark, sample_dir, distributions):
    result = rows(forecasts.averaged_forecast(spark, sample_dir))
    assert len(result) == len(distributions) * 120
    last_closes = {
        series_id: bars[-1]["close"]
        for series_id, bars in load_candle_histories(sample_dir).items()
    }
    num_within_tolerance = 0
    for series_id, step, expected, mean, min_close, max_close in result:
        first_moment, second_moment = (
            expected_value(
                distributions[series_id], lambda b: math.exp(power * b / 1000)
            )
            for power in (1, 2)
        )
        assert expected == pytest.approx(
            last_closes[series_id] * first_moment**step, rel=1e-9
        )
        assert min_close <= mean <= max_close
        standard_error = last_closes[series_id] * math.sqrt(
            max(second_moment**step - first_moment ** (2 * step), 0) / 10
        )
        num_within_tolerance += (
            abs(mean - expected) <= 5 * standard_error + 1e-9 * expected
        )
    assert num_within_tolerance >= 0.95 * len(result)
    assert rows(forecasts.averaged_forecast(spark, sample_dir)) == result


def test_ohlcv_forecasts_continue_from_latest_candle(spark, sample_dir):
    result = forecasts.forecast_table_refresh(spark, sample_dir)
    assert_valid_candles(result)
    contexts = {
        series_id: bars[-400:]
        for series_id, bars in load_candle_histories(sample_dir).items()
    }
    actual = rows(
        result, "series_id", "step", "origin_ts", "ts", "context_rows", "open", "close"
    )
    assert [row[:2] for row in actual] == [
        (key, step) for key in sorted(contexts) for step in range(1, 121)
    ]
    for previous, (series_id, step, origin_ts, ts, context_rows, open_price, _) in zip(
        [None, *actual], actual
    ):
        bars = contexts[series_id]
        if step == 1:
            interval = min(
                (b["ts"] - a["ts"] for a, b in zip(bars, bars[1:])),
                default=timedelta(minutes=1),
            )
        assert (origin_ts, ts, context_rows) == (
            bars[-1]["ts"],
            bars[-1]["ts"] + step * interval,
            len(bars),
        )
        assert open_price == (bars[-1]["close"] if step == 1 else previous[-1])


def test_refresh_overwrites_only_series_in_feed(spark, tables, output_dir):
    def refresh(feed):
        settings = ForecastSettings(method="last", pred_len=2)
        table = forecasts.forecast_table_refresh(
            spark, tables.put("candles", feed), output_dir, settings=settings
        )
        return rows(table, "series_id", "step", "close")

    refresh([candle(1, at(), 1.0), candle(2, at(days=1), 2.0, "B")])
    updates = [candle(3, at(days=5), 3.0)]
    assert (
        refresh(updates)
        == refresh(updates)
        == [("A", 1, 3.0), ("A", 2, 3.0), ("B", 1, 2.0), ("B", 2, 2.0)]
    )


@pytest.mark.parametrize(
    "name",
    [
        "candle_store_upsert",
        "candle_feed_quality",
        "normalised_context",
        "candle_tokens",
        "candle_resample",
        "forecast_baselines",
        "forecast_ar1",
        "sampling_distribution",
        "lookback_backtest",
        "next_token_model",
        "stream_candle_validation",
        "stream_forecast_refresh",
    ],
)
def test_edge_case_series_match_reference_sql(spark, tables, name):
    prices = {
        "lone": [3.0],
        "pair": [3.0, 4.0],
        "flat": [0.1] * 60,
        "flat until the end": [0.1] * 5 + [0.2],
        "spike": [10.0] * 40 + [1000.0] + [10.0] * 40,
        "zigzag": [1.0, 9.0] * 13,
        "doubling": [2.0**power for power in range(24)],
        "long": [100.0 + (n * 7919) % 101 for n in range(700)],
        "LONG": [1.0, 2.0, 4.0],
        "long ": [5.0] * 23,
    }
    bars = [
        (key, at(hours=5 * n), price)
        for key, values in prices.items()
        for n, price in enumerate(values)
    ]
    feed = [
        candle(feed_seq, ts, price, key)
        for feed_seq, (key, ts, price) in enumerate(bars)
    ]
    invalid_fields = [
        {"close": None},
        {"open": math.nan},
        {"high": math.nan},
        {"high": math.inf},
        {"low": 0.0},
        {"low": 500.0},
        {"high": 1.0},
        {"volume": -1.0},
        {"volume": math.inf},
        {"amount": math.nan, "open": -1.0},
    ]
    feed += [
        candle(2000 + n, at(hours=5 * n), 100.0, "long", **fields)
        for n, fields in enumerate(invalid_fields)
    ]
    feed += [
        candle(3000, at(), 77.0, "long", volume=None),
        candle(3001, at(), -1.0, "never valid"),
        *feed[::9],
    ]
    assert assert_matches_sql(spark, tables.put("candles", feed), name)


@pytest.mark.parametrize(
    "name", ["ticks_to_candles", "ticks_to_forecast", "stream_candles"]
)
def test_edge_case_trades_match_reference_sql(spark, tables, name):
    trades = [
        (2**63 - 1, 0, 5.0, 1.0),
        (-(2**63), 0.000001, 6.0, None),
        (7, 0, 4.0, 0.0),
        (8, 59.999999, 9.0, 2.0),
        (9, 59.999999, 8.0, 2.0),
        (10, 60, 1.0, 1.0),
        (11, 600, 2.0, 1.0),
        *(
            (20 + n, 30, price, 1.0)
            for n, price in enumerate([None, 0.0, -1.0, math.nan, math.inf])
        ),
        *(
            (30 + n, 30, 99.0, quantity)
            for n, quantity in enumerate([-1.0, math.nan, math.inf])
        ),
    ]
    ticks = [
        {
            "tick_id": tick_id,
            "series_id": "A",
            "ts": at(seconds),
            "price": price,
            "quantity": size,
            "received_at": at(-n),
        }
        for n, (tick_id, seconds, price, size) in enumerate(trades)
    ]
    assert assert_matches_sql(spark, tables.put("trade_ticks", ticks * 2), name)


def test_pruning_old_days_preserves_forecast_context(spark, tables, monkeypatch):
    monkeypatch.setattr("wickwatch.operators.history.TRIMMED_FEED_BYTES", 0)
    timestamps_by_series = {
        "dense": [at(minutes=10 * n) for n in range(3000)],
        "daily": [at(days=n) for n in range(450)],
        "corrected again and again": [at(days=min(n, 30)) for n in range(900)],
        "lone": [at()],
    }
    bars = [
        (key, ts)
        for key, timestamps in timestamps_by_series.items()
        for ts in timestamps
    ]
    feed = [
        candle(feed_seq, ts, 100.0 + feed_seq % 17, key)
        for feed_seq, (key, ts) in enumerate(bars)
    ]
    feed += [
        candle(9000 + n, at(days=500, minutes=n), -1.0, "daily") for n in range(500)
    ]
    data_dir = tables.put("candles", feed + feed[::2])
    assert assert_matches_sql(spark, data_dir, "forecast_baselines")
    counts = dict(
        rows(
            history(read_table(spark, data_dir, "candles"), latest=400)
            .groupBy("series_id")
            .count()
        )
    )
    assert (
        counts["daily"] == 400
        and 400 <= counts["dense"] < 1500
        and counts["corrected again and again"] == 31
    )


def test_accuracy_scores_each_method_on_holdout_closes(spark, tables):
    prices = {
        "line": [10.0 + n for n in range(40)],
        "cycle": [10.0 + n % 24 for n in range(60)],
        "no whole season": [5.0] * 13,
        "too short": [5.0] * 12,
    }
    bars = [
        (key, at(minutes=n), price)
        for key, values in prices.items()
        for n, price in enumerate(values)
    ]
    feed = [
        candle(feed_seq, ts, price, key)
        for feed_seq, (key, ts, price) in enumerate(bars)
    ]
    feed += [candle(900, at(days=1), math.nan, "line"), *feed[::3]]
    result = forecasts.forecast_accuracy(spark, tables.put("candles", feed), steps=3)
    errors = {
        (key, method): mape
        for key, method, mape in rows(result, "series_id", "method", "mape")
    }
    assert len(errors) == 3 * 7 - 1 and ("no whole season", "seasonal") not in errors
    assert errors["line", "last"] == pytest.approx((1 / 47 + 2 / 48 + 3 / 49) / 3)
    assert errors["line", "mean"] == pytest.approx(
        sum(1 - 36.5 / close for close in (47, 48, 49)) / 3
    )
    best_methods = rows(
        result.filter("best AND series_id <> 'no whole season'"),
        "series_id",
        "method",
        "right_direction",
    )
    assert {("cycle", "seasonal", True), ("line", "drift", True)} == set(
        best_methods
    ) - {("line", "ar1", True)}


def test_rejects_invalid_settings(spark, tables):
    with pytest.raises(ValueError, match="pred_len"):
        ForecastSettings(pred_len=0)
    with pytest.raises(ValueError, match="unknown forecast method"):
        forecasts.forecast_table_refresh(
            spark, tables.path, settings=ForecastSettings(method="guess")
        )
