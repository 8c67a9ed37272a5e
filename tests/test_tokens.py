"""Tests for the coarse and fine token tables and the forecasts sampled from them."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.support import assert_same_rows, at, candle, load_candle_histories, rows
from wickwatch.plans.tokens import next_token_forecast, next_token_model
from wickwatch.settings import ForecastSettings

pytestmark = pytest.mark.usefixtures("scalable_writes")


@pytest.fixture
def zigzag(tables):
    """Write 20 candles whose log returns alternate between +33 bins (tokens 17, 1) and -2 bins (tokens 15, 30)."""
    levels = [31 * (n // 2) + 33 * (n % 2) for n in range(20)]
    return tables.put(
        "candles",
        [
            candle(n, at(minutes=n), math.exp(level / 5000))
            for n, level in enumerate(levels)
        ],
    )


def test_token_tables_are_written_with_model_version(spark, zigzag, output_dir):
    next_token_model(spark, zigzag, output_dir, model_version="v7")
    assert rows(spark.read.parquet(f"{output_dir}/next_token_tables")) == [
        (15, 17, 9, 1.0, "v7", "coarse"),
        (15, 30, 9, 1.0, "v7", "fine"),
        (17, 1, 10, 1.0, "v7", "fine"),
        (17, 15, 9, 1.0, "v7", "coarse"),
    ]


def test_periodic_returns_are_forecast_with_zero_error(spark, zigzag, output_dir):
    paths = next_token_forecast(
        spark, zigzag, output_dir, settings=ForecastSettings(sample_count=2)
    )
    assert rows(paths, "step", "coarse", "fine") == sorted(
        [(1, 15, 30), (2, 17, 1), (3, 15, 30), (4, 17, 1)] * 2
    )
    forecasts = spark.read.parquet(f"{output_dir}/token_forecasts")
    assert_same_rows(
        rows(forecasts, "ts", "close"), rows(forecasts, "ts", "actual_close")
    )
    error = spark.read.parquet(f"{output_dir}/token_forecast_error").first()
    naive_mape = sum(abs(math.exp(-bins / 5000) - 1) for bins in (-2, 31, 29, 62)) / 4
    assert (
        error[1:] == pytest.approx((4, 0, naive_mape))
        and error.model_version == forecasts.first().model_version
    )


def top_p_distribution(counts):
    nucleus = {}
    for token in sorted(counts, key=lambda token: (-counts[token], token)):
        if 10 * sum(nucleus.values()) < 9 * counts.total():
            nucleus[token] = counts[token]
    return {token: count / sum(nucleus.values()) for token, count in nucleus.items()}


def test_samples_follow_training_distribution_without_holdout_leakage(
    spark, sample_dir
):
    transition_counts = defaultdict(Counter)
    fine_counts = defaultdict(Counter)
    path_state = {}
    holdout_rows = []
    for key, bars in sorted(load_candle_histories(sample_dir).items()):
        n_train = len(bars) - (min(120, len(bars) // 5) if len(bars) >= 10 else 0)
        return_bins = (
            round(5000 * math.log(curr["close"] / prev["close"]))
            for prev, curr in pairwise(bars[:n_train])
        )
        tokens = [
            divmod(min(max(512 + return_bin, 0), 1023), 32)
            for return_bin in return_bins
        ]
        for (prev_coarse, _), (next_coarse, _) in pairwise(tokens):
            transition_counts[prev_coarse][next_coarse] += 1
        for coarse, fine in tokens:
            fine_counts[coarse][fine] += 1
        for path in range(1, 6) if n_train < len(bars) else ():
            path_state[key, path] = tokens[-1][0], bars[n_train - 1]["close"]
            holdout_rows += [
                (key, path, step, bar["ts"], bar["close"])
                for step, bar in enumerate(bars[n_train:], 1)
            ]

    result = rows(next_token_forecast(spark, sample_dir))
    marginal_counts = sum(transition_counts.values(), Counter())
    assert [(*row[:4], row[7]) for row in result] == holdout_rows
    residual_sum, variance = Counter(), Counter()
    for key, path, _, _, coarse, fine, close, _ in result:
        prev_coarse, last_close = path_state[key, path]
        assert close == pytest.approx(
            last_close * math.exp((32 * coarse + fine - 512) / 5000)
        )
        path_state[key, path] = coarse, close
        for stage, token, counts in (
            ("coarse", coarse, transition_counts[prev_coarse] or marginal_counts),
            ("fine", fine, fine_counts[coarse]),
        ):
            probabilities = top_p_distribution(counts)
            mean = sum(candidate * prob for candidate, prob in probabilities.items())
            assert token in probabilities
            residual_sum[stage] += token - mean
            variance[stage] += sum(
                (candidate - mean) ** 2 * prob
                for candidate, prob in probabilities.items()
            )
    assert all(
        abs(residual_sum[stage]) <= 4 * math.sqrt(variance[stage])
        for stage in ("coarse", "fine")
    )
    assert rows(next_token_forecast(spark, sample_dir)) == result
