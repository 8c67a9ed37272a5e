"""Test prediction response schemas and the invariants shared by all forecast methods."""

import json
import math
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    assert_valid_candles,
    at,
    make_bar,
    item,
    overrides,
    request,
    rows,
    fetch_sorted_sql_rows,
)
from wickwatch.functions.candles import PRICE_COLUMNS, VALUE_COLUMNS
from wickwatch.operators.forecasting import METHODS
from wickwatch.operators.responses import check_one_forecast_per_item
from wickwatch.plans import predictions
from wickwatch.plans.requests_sql import PARSED_REQUESTS
from wickwatch.settings import BATCH_ROUTE, SINGLE_ROUTE, ForecastSettings

pytestmark = pytest.mark.usefixtures("scalable_writes")


def random_walk(length, seed=0):
    rng, price = random.Random(seed), 100.0
    return [price := price * math.exp(rng.gauss(0, 0.02)) for _ in range(length)]


def closes_by_request(result):
    closes = {}
    for request_no, _, close in rows(result, "request_no", "step", "close"):
        closes.setdefault(request_no, []).append(close)
    return closes


@pytest.mark.parametrize(
    "job, route",
    [
        (predictions.predict_single, SINGLE_ROUTE),
        (predictions.predict_batch, BATCH_ROUTE),
    ],
)
def test_forecasts_cover_every_accepted_horizon(spark, sample_dir, job, route):
    result = job(spark, sample_dir)
    expected_sql = f"""
        WITH {PARSED_REQUESTS}
        SELECT request_no, step, series_id, ts FROM horizons JOIN verdicts USING (request_no) WHERE route = '{route}'"""
    assert rows(
        result, "request_no", "step", "series_id", "ts"
    ) == fetch_sorted_sql_rows(sample_dir, expected_sql)
    assert_valid_candles(result)


def test_forecast_length_matches_horizon_up_to_max_request_size(spark, tables):
    requests = [
        request(1, item(random_walk(400), 120)),
        request(2, item(random_walk(2048), 512)),
        request(3, item(random_walk(1), 1)),
    ]
    closes = closes_by_request(
        predictions.predict_single(spark, tables.put("forecast_requests", requests))
    )
    assert {request_no: len(values) for request_no, values in closes.items()} == {
        1: 120,
        2: 512,
        3: 1,
    }


@pytest.mark.parametrize("method", METHODS)
def test_invariants_hold_for_every_method(spark, tables, method):
    prices = random_walk(600)
    long_item = item(prices, 30)
    same_suffix_item = item(random_walk(88, seed=1) + prices[88:], 30, series_id="B")
    edge_case_parameters = [
        overrides(temperature=0, top_k=-1, top_p=0, sample_count=0),
        overrides(temperature="NaN", top_k=10**12, top_p="NaN", sample_count=-3),
        overrides(temperature="Infinity", top_p=7, sample_count=10_000),
        overrides(temperature=1e-300),
        dict.fromkeys(overrides()),
    ]
    extremes = [
        [1e-300, 1e300, 1e-300, 1e300],
        [1e308, 1e-5],
        [100.0, 50.0, 1.0],
        [5e-324] * 3,
    ]
    constant_item = item(
        [7.0] * 30, 30, candles=[dict.fromkeys(PRICE_COLUMNS, 7.0)] * 30
    )
    bodies = [
        long_item,
        same_suffix_item,
        constant_item,
        item(
            candles=[
                make_bar(),
                make_bar(),
                make_bar(
                    close="Infinity", high="Infinity", volume="Infinity", amount=None
                ),
            ]
        ),
        *(
            item(prices[:50], 30, overrides=parameters)
            for parameters in edge_case_parameters
        ),
        *(
            item(
                values,
                512,
                candles=[dict.fromkeys(PRICE_COLUMNS, value) for value in values],
            )
            for values in extremes
        ),
    ]
    data_dir = tables.put(
        "forecast_requests",
        [request(request_no, body) for request_no, body in enumerate(bodies)],
    )
    result = predictions.predict_single(
        spark, data_dir, settings=ForecastSettings(method=method)
    )
    assert_valid_candles(result)
    closes = closes_by_request(result)
    assert len(closes) == len(bodies)
    assert closes[0] == closes[1]
    assert all(
        price == pytest.approx(7.0)
        for row in rows(result.filter("request_no = 2"), *PRICE_COLUMNS)
        for price in row
    )
    assert len(set(rows(result, "model_version", "tokenizer_version"))) == 1


def test_forecaster_applies_sampling_parameters(spark, tables):
    returns = [0.01] * 12 + [-0.02] * 6 + [0.03] * 2
    prices = [100 * math.exp(sum(returns[:count])) for count in range(len(returns) + 1)]
    cases = [
        overrides(top_k=1),
        overrides(top_p=0.5),
        overrides(temperature=0.01),
        overrides(top_p=1),
        overrides(top_p=1, sample_count=64),
        overrides(top_p=1, sample_count=1000),
    ]
    data_dir = tables.put(
        "forecast_requests",
        [request(n, item(prices, 40, overrides=o)) for n, o in enumerate(cases)],
    )
    closes = closes_by_request(predictions.predict_single(spark, data_dir))
    greedy_path = pytest.approx(
        [prices[-1] * math.exp(0.01 * step) for step in range(1, 41)]
    )
    assert (
        closes[0] == greedy_path
        and closes[1] == greedy_path
        and closes[2] == greedy_path
    )
    assert closes[3] != greedy_path
    expectation = [
        prices[-1] * (sum(map(math.exp, returns)) / 20) ** step for step in range(1, 41)
    ]
    assert closes[4] == pytest.approx(expectation, rel=0.06)
    assert closes[5] == pytest.approx(expectation, rel=0.015) and closes[
        5
    ] != pytest.approx(expectation)
    expected_value_df = predictions.predict_single(
        spark, data_dir, settings=ForecastSettings(method="expected")
    )
    assert closes_by_request(expected_value_df)[5] == pytest.approx(expectation)
    assert closes_by_request(predictions.predict_single(spark, data_dir)) == closes
    reseeded_df = predictions.predict_single(
        spark, data_dir, settings=ForecastSettings(seed=1)
    )
    assert closes_by_request(reseeded_df)[3] != closes[3]


def test_large_sample_counts_are_not_capped(spark, tables):
    counts = [513, 5_000, 100_003]
    growth = math.exp(0.1)
    requests = [
        request(
            n,
            item(
                [1.0, growth, growth], 1, overrides=overrides(top_p=1, sample_count=n)
            ),
        )
        for n in counts
    ]
    data_dir = tables.put("forecast_requests", requests)
    first_run, second_run = (
        closes_by_request(
            predictions.predict_single(
                spark, data_dir, settings=ForecastSettings(seed=seed)
            )
        )
        for seed in (0, 1)
    )
    for count in counts:
        # Each path rises or stays flat, so the mean gives the number that rose: an integer close to count / 2.
        up_paths = (first_run[count][0] / growth - 1) / (growth - 1) * count
        assert up_paths == pytest.approx(round(up_paths), abs=1e-4) and abs(
            up_paths - count / 2
        ) < 2.5 * math.sqrt(count)
        assert first_run[count] != second_run[count]


def test_incremental_load_preserves_earlier_date_partitions(spark, tables, output_dir):
    first_day_requests = [
        request(1, item(steps=1)),
        request(2, "{"),
        request(3, item(candles=[])),
    ]
    predictions.predict_single(
        spark, tables.put("forecast_requests", first_day_requests), output_dir
    )
    files = sorted(Path(output_dir).glob("single_*/date=2025-03-30/*"))
    next_day_dir = tables.put(
        "forecast_requests", [request(4, item(steps=1), sent_at=at(days=1))]
    )
    assert rows(
        predictions.predict_single(spark, next_day_dir, output_dir), "request_no"
    ) == [(1,), (4,)]
    assert sorted(Path(output_dir).glob("single_*/date=2025-03-30/*")) == files
    rejects_df = spark.read.parquet(f"{output_dir}/single_rejects")
    assert rows(rejects_df, "request_no", "outcome", "status_code") == [
        (2, "malformed", 422),
        (3, "invalid", 422),
    ]


def test_persists_one_response_per_request_across_runs(spark, tables, output_dir):
    prices = [float(price) for price in range(1, 11)]
    infinite_volume_item = item(prices, candles=[make_bar(volume="Infinity")] * 10)
    requests = [
        request(1, item(prices, series_id=None)),
        request(2, [item(prices, 1, series_id="Z"), item(prices[::-1], 1)]),
        request(3, [item(prices), item(prices[:9]), infinite_volume_item]),
        request(4, "{"),
        request(5, []),
    ]
    predictions.answer_requests(
        spark, tables.put("forecast_requests", requests[:2] * 2), output_dir
    )
    result = predictions.answer_requests(
        spark, tables.put("forecast_requests", requests[1:]), output_dir
    )
    assert rows(result.drop("document")) == [
        (1, "accepted", 200, 0),
        (2, "accepted", 200, 0),
        (3, "model_failed", 500, 2),
        (4, "malformed", 422, None),
        (5, "empty_batch", 500, None),
    ]
    single, batch, *errors = (
        json.loads(text) for _, text in rows(result, "request_no", "document")
    )
    points = single.pop("prediction")
    assert single == {
        "series_id": None,
        "model_version": "median",
        "tokenizer_version": None,
    }
    assert [datetime.fromisoformat(point["timestamp"]) for point in points] == [
        at(minutes=10),
        at(minutes=11),
    ]
    assert [point["close"] for point in points] == pytest.approx([6.0, 6.0])
    assert [
        (entry["series_id"], round(entry["prediction"][0]["close"], 6))
        for entry in batch
    ] == [("Z", 6), ("A", 5)]
    error_fields = [
        (
            error["error"],
            error["request_id"],
            datetime.fromisoformat(error["timestamp"]),
        )
        for error in errors
    ]
    assert error_fields == [
        ("InternalError", "3", at(3)),
        ("ValidationError", "4", at(4)),
        ("InternalError", "5", at(5)),
    ]
    assert all(error["message"] for error in errors)


def test_batches_are_accepted_or_rejected_atomically(spark, tables, output_dir):
    requests = [
        request(1, [item(random_walk(200, seed), 60) for seed in range(3)]),
        request(2, [item(), item(candles=[make_bar(), make_bar(low=200), make_bar()])]),
        request(3, []),
        request(4, [item(), item(overrides=overrides(top_k=2))]),
    ]
    data_dir = tables.put("forecast_requests", requests * 2)
    for _ in range(2):
        result = predictions.predict_batch(spark, data_dir, output_dir)
        assert rows(result.groupBy("request_no", "item_pos").count()) == [
            (1, 0, 60),
            (1, 1, 60),
            (1, 2, 60),
        ]
    assert rows(
        spark.read.parquet(f"{output_dir}/batch_forecasts").select("date").distinct()
    ) == [(at().date(),)]
    rejects_df = spark.read.parquet(f"{output_dir}/batch_rejects")
    assert rows(rejects_df, "request_no", "outcome") == [
        (2, "invalid"),
        (3, "empty_batch"),
        (4, "mixed_parameters"),
    ]
    lenient_df = predictions.predict_batch(spark, data_dir, allow_mixed_parameters=True)
    assert set(rows(lenient_df, "request_no")) == {(1,), (4,)}


def test_model_runs_once_per_distinct_input_and_error_fails_entire_request(
    spark, tables, output_dir
):
    call_count = spark.sparkContext.accumulator(0)

    class PersistenceModel:
        def predict(self, context, times, horizon, parameters):
            call_count.add(1)
            if parameters["top_k"] == 13 and len(context) == 2:
                raise ValueError("unlucky")
            return context[[-1] * len(horizon)]

    failing_overrides = overrides(top_k=13)
    requests = [
        *(
            request(request_no, item(series_id=f"S{request_no}"))
            for request_no in range(30)
        ),
        request(30, [item([1.0, 5.0]), item()]),
        request(
            31,
            [
                item([1.0, 5.0], overrides=failing_overrides),
                item(overrides=failing_overrides),
            ],
        ),
        request(32, item(candles=[])),
    ]
    data_dir = tables.put("forecast_requests", requests * 2)
    result = predictions.predict_with_model(
        spark, data_dir, output_dir, load_model=PersistenceModel
    )
    expected = [
        *((request_no, 0, f"S{request_no}", 102.0) for request_no in range(30)),
        (30, 0, "A", 5.0),
        (30, 1, "A", 102.0),
    ]
    assert_same_rows(
        rows(result, "request_no", "item_pos", "series_id", "close"),
        sorted(expected * 2),
    )
    assert call_count.value == 4
    failed_df = spark.read.parquet(f"{output_dir}/failed_items")
    assert rows(failed_df, "request_no", "item_pos", "error") == [
        (31, 0, "ValueError: unlucky")
    ]
    assert rows(
        spark.read.parquet(f"{output_dir}/model_rejects"), "request_no", "outcome"
    ) == [(32, "invalid")]


def test_response_documents_match_service_schema(spark, tables, output_dir):
    batch = [
        item([float(price)], series_id=name)
        for price, name in enumerate("ZYXWVUTSRQPO", start=1)
    ]
    requests = [
        request(
            1,
            item(
                series_id=None,
                candles=[make_bar(), make_bar(), make_bar(5.0, volume=None)],
            ),
        ),
        request(2, batch),
    ]
    predictions.forecast_responses(
        spark, tables.put("forecast_requests", requests), output_dir
    )
    documents = [
        json.loads(line)
        for (line,) in rows(spark.read.text(f"{output_dir}/response_documents"))
    ]
    (batch_doc,), (single_doc,) = (
        [doc for doc in documents if isinstance(doc, doc_type)]
        for doc_type in (list, dict)
    )
    assert "".join(response["series_id"] for response in batch_doc) == "ZYXWVUTSRQPO"
    assert single_doc["series_id"] is None and single_doc["tokenizer_version"] is None
    assert [list(point) for point in single_doc["prediction"]] == [
        ["timestamp", *VALUE_COLUMNS]
    ] * 2
    assert single_doc["prediction"][0]["timestamp"] == at(minutes=3).isoformat(
        timespec="microseconds"
    )
    assert (
        single_doc["prediction"][1]["close"],
        single_doc["prediction"][1]["volume"],
    ) == (5.0, 0.0)


@pytest.mark.parametrize("answered", [[(1, 0)], [(1, 0)] * 3, [(1, 0), (1, 0), (1, 1)]])
def test_missing_or_extra_forecast_point_raises(spark, answered):
    items_df = spark.createDataFrame(
        [(1, 0, [1, 2])], "request_no long, item_pos int, horizon array<int>"
    )
    with pytest.raises(RuntimeError, match="request 1"):
        check_one_forecast_per_item(
            items_df,
            spark.createDataFrame(answered, "request_no long, item_pos int"),
            lit(1),
        )
