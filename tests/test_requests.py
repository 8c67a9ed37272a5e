"""Tests for request body parsing and validation. The invalid bodies are synthetic."""

import json
import math
from datetime import datetime

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    make_bar,
    load_candle_histories,
    item,
    overrides,
    request,
    rows,
)
from wickwatch.functions.candles import VALUE_COLUMNS
from wickwatch.plans import requests
from wickwatch.settings import BATCH_ROUTE, ForecastSettings


def without_key(mapping, key):
    return {name: value for name, value in mapping.items() if name != key}


def item_with_candle(candle):
    return item(candles=[make_bar(), candle, make_bar()])


def swapped(times, index):
    return [*times[:index], times[index + 1], times[index], *times[index + 2 :]]


TEN_CANDLE_ITEM = item([100.0] * 10, steps=3)

# Each case is a request body and its expected violations as (item_pos, rule, field, idx).
CASES = {
    "smallest": (item([5.0], steps=1), []),
    "largest": (item([5.0] * 2048, steps=512), []),
    "no id in a single body": (without_key(item(), "series_id"), []),
    "numbers as strings": (item_with_candle(make_bar(open="100", volume="1e3")), []),
    "infinite high": (item_with_candle(make_bar(high="Infinity")), []),
    "null volume": (item_with_candle(make_bar(volume=None)), []),
    "null overrides": (item(overrides=dict.fromkeys(overrides())), []),
    "whole number with a point": (
        item(overrides=overrides(top_k=5.0, pred_len="7")),
        [],
    ),
    "unknown keys": (item(note={"candles": 1}), []),
    "white space around the object": (f" {json.dumps(item())}\r\n", []),
    "cut off after an inner brace": (
        '{"overrides": {"top_k": 1}',
        [(None, "malformed", None, None)],
    ),
    "single quotes": (
        json.dumps(item()).replace('"', "'"),
        [(None, "malformed", None, None)],
    ),
    "empty object": (
        "{ }",
        [
            (0, "required", key, None)
            for key in ("candles", "prediction_timestamps", "timestamps")
        ],
    ),
    "null body": (None, [(None, "malformed", None, None)]),
    "empty body": ("", [(None, "malformed", None, None)]),
    "cut off": (json.dumps(item())[:-1], [(None, "malformed", None, None)]),
    "text after the object": (
        json.dumps(item()) + " x",
        [(None, "malformed", None, None)],
    ),
    "two objects": (
        json.dumps(item()) + "," + json.dumps(item()),
        [(None, "malformed", None, None)],
    ),
    "bracket after the object": (
        json.dumps(item()) + "]",
        [(None, "malformed", None, None)],
    ),
    "list as body": (json.dumps([item()]), [(None, "malformed", None, None)]),
    "empty lists": (
        item(candles=[], timestamps=[], prediction_timestamps=[]),
        [
            (0, "size", "candles", None),
            (0, "size", "prediction_timestamps", None),
            (0, "size", "timestamps", None),
        ],
    ),
    "too many candles, left unchecked": (
        item([-1.0] * 2049),
        [(0, "size", "candles", None)],
    ),
    "too long a horizon": (
        item(steps=513),
        [(0, "size", "prediction_timestamps", None)],
    ),
    "missing list": (
        without_key(item(), "timestamps"),
        [(0, "required", "timestamps", None)],
    ),
    "text for a list": (item(candles="none"), [(0, "type", "candles", None)]),
    "number for a candle": (item_with_candle(7), [(0, "type", "candles", 1)]),
    "number for an id": (item(series_id=7), [(0, "type", "series_id", None)]),
    "missing price": (
        item_with_candle(without_key(make_bar(), "close")),
        [(0, "required", "close", 1)],
    ),
    "unreadable values": (
        item_with_candle(make_bar(open="n/a", low=True, amount=[1])),
        [(0, "type", "amount", 1), (0, "type", "low", 1), (0, "type", "open", 1)],
    ),
    "out of range, so no shape check": (
        item_with_candle(make_bar(high=0, close="NaN", volume=-1)),
        [(0, "range", "close", 1), (0, "range", "high", 1), (0, "range", "volume", 1)],
    ),
    "inverted, the low rule first": (
        item_with_candle(make_bar(high=95, low=105)),
        [(0, "ohlc", "low", 1)],
    ),
    "high below close": (
        item_with_candle(make_bar(close=150)),
        [(0, "ohlc", "high", 1)],
    ),
    "impossible dates": (
        item(timestamps=["yesterday", "2025-02-30T00:00:00", "2025-03-01"]),
        [
            (0, "type", "timestamps", 0),
            (0, "type", "timestamps", 1),
            (0, "type", "timestamps", 2),
        ],
    ),
    "one impossible date among plain times": (
        item(timestamps=["2025-02-27T00:00:00", "2025-02-30T00:00:00", None]),
        [(0, "type", "timestamps", 1), (0, "type", "timestamps", 2)],
    ),
    "partial overrides": (
        item(overrides={"pred_len": 2, "temperature": 1.0, "sample_count": 1}),
        [(0, "required", "top_k", None), (0, "required", "top_p", None)],
    ),
    "fraction for a count": (
        item(overrides=overrides(top_k=2.5)),
        [(0, "type", "top_k", None)],
    ),
    "list for overrides": (item(overrides=[]), [(0, "type", "overrides", None)]),
    "length hides order": (
        {
            **TEN_CANDLE_ITEM,
            "timestamps": swapped(TEN_CANDLE_ITEM["timestamps"], 5)[:-1],
        },
        [(0, "length", "timestamps", None)],
    ),
    "swapped timestamps": (
        {**TEN_CANDLE_ITEM, "timestamps": swapped(TEN_CANDLE_ITEM["timestamps"], 5)},
        [(0, "order", "timestamps", 6)],
    ),
    "swapped horizon": (
        {
            **TEN_CANDLE_ITEM,
            "prediction_timestamps": swapped(
                TEN_CANDLE_ITEM["prediction_timestamps"], 1
            ),
        },
        [(0, "order", "prediction_timestamps", 2)],
    ),
    "equal times in different zones": (
        item(
            [1.0],
            timestamps=["2025-01-01T12:00:00Z"],
            prediction_timestamps=["2025-01-01T14:00:00+02:00"],
        ),
        [(0, "overlap", "prediction_timestamps", 0)],
    ),
    "field error hides series rules": (
        item(candles=[make_bar(open=-1)]),
        [(0, "range", "open", 0)],
    ),
    "batch item without id": (
        [item(), item(series_id=None)],
        [(1, "required", "series_id", None)],
    ),
    "batch item that is no object": (
        [None, item(), 3],
        [(0, "type", "items", None), (2, "type", "items", None)],
    ),
}


@pytest.fixture(scope="module")
def judged_cases(spark, module_tables):
    input_dir = module_tables.put(
        "forecast_requests",
        [request(n, body) for n, (body, _) in enumerate(CASES.values())],
    )
    outcomes = dict(
        rows(requests.request_quarantine(spark, input_dir), "request_no", "outcome")
    )
    return assert_matches_sql(spark, input_dir, "request_violations"), outcomes


@pytest.mark.parametrize("name", CASES)
def test_violations_and_outcome(judged_cases, name):
    violations, outcomes = judged_cases
    request_no = list(CASES).index(name)
    expected = CASES[name][1]
    assert [row[1:] for row in violations if row[0] == request_no] == expected
    assert (outcomes[request_no] == "accepted") == (not expected)


def test_violations_table_includes_value_and_constraint(spark, tables, output_dir):
    requests.request_violations(
        spark,
        tables.put(
            "forecast_requests", [request(1, item_with_candle(make_bar(volume=-3)))] * 2
        ),
        output_dir,
    )
    violations_df = spark.read.parquet(f"{output_dir}/request_violations")
    assert rows(violations_df, "field", "value", "constraint") == [
        ("volume", "-3", "at least 0")
    ]


def test_each_request_is_written_to_exactly_one_table(spark, tables, output_dir):
    records = [
        request(1, [item(), item(overrides=overrides(temperature=1))]),
        request(2, []),
        request(3, [item(), item(overrides=overrides(top_k=None, top_p=0.5))]),
        request(4, [item(overrides=overrides(top_k=3)), item(candles=[])]),
        request(5, item(), route=BATCH_ROUTE),
    ]
    input_dir = tables.put("forecast_requests", records * 2)
    for _ in range(2):
        assert rows(requests.request_quarantine(spark, input_dir, output_dir)) == [
            (1, "accepted", 200, 2, 0, None),
            (2, "empty_batch", 500, 0, 0, None),
            (3, "mixed_parameters", 500, 2, 0, "top_k"),
            (4, "invalid", 422, 2, 1, None),
            (5, "malformed", 422, None, None, None),
        ]
    assert rows(
        spark.read.parquet(f"{output_dir}/accepted_requests"), "request_no", "body"
    ) == [(1, records[0]["body"])]
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantined_requests")
    assert rows(quarantined_df, "request_no", "body") == [
        (row["request_no"], row["body"]) for row in records[1:]
    ]


def test_each_rejected_request_gets_one_error_response_with_details(
    spark, tables, output_dir
):
    records = [
        request(1, item()),
        request(2, [item(), item_with_candle(make_bar(volume=-3, open="n/a"))]),
        request(3, [item(), item(overrides=overrides(top_p=0.5))]),
        request(4, "{"),
    ]
    result = requests.error_responses(
        spark, tables.put("forecast_requests", records * 2), output_dir
    )
    assert rows(result, "request_no", "status_code", "error", "message") == [
        (2, 422, "ValidationError", "1 of 2 items failed validation"),
        (3, 500, "BatchError", "the items differ in top_p"),
        (
            4,
            422,
            "ValidationError",
            "the body is not a JSON object of the expected form",
        ),
    ]
    documents = [
        json.loads(line)
        for (line,) in rows(spark.read.text(f"{output_dir}/error_documents"))
    ]
    assert [
        [tuple(detail.values())[:5] for detail in document["details"]]
        for document in documents
    ] == [
        [(1, 1, "open", "type", "n/a"), (1, 1, "volume", "range", "-3")],
        [],
        [(None, None, None, "malformed", None)],
    ]


def test_candles_round_trip_through_requests(spark, data_root, output_dir):
    input_dir = str(data_root / "sf0.001")
    for _ in range(2):
        requests.candles_to_requests(
            spark,
            input_dir,
            output_dir,
            settings=ForecastSettings(lookback=50, pred_len=7),
        )
    expected = [
        (series_id, bar["ts"], *(bar[name] for name in VALUE_COLUMNS))
        for series_id, bars in load_candle_histories(input_dir).items()
        for bar in bars[-50:]
    ]
    assert rows(
        requests.request_candle_rows(spark, output_dir),
        "series_id",
        "ts",
        *VALUE_COLUMNS,
    ) == sorted(expected)
    assert set(
        rows(requests.resolved_parameters(spark, output_dir), "pred_len", "horizon_len")
    ) == {(7, 7)}


def test_null_volume_is_detected_with_plain_or_unicode_escaped_key(spark, tables):
    body = json.dumps(item([1.0], candles=[make_bar(volume=None)]))
    records = [
        request(1, body),
        request(2, body.replace("volume", "v\\u006flume")),
        request(3, item([1.0], series_id=None)),
    ]
    result = requests.request_candle_rows(
        spark, tables.put("forecast_requests", records)
    )
    assert rows(result, "request_no", "volume", "amount") == [
        (1, None, 0.0),
        (2, None, 0.0),
        (3, 10.0, 0.0),
    ]


def test_candle_rows_preserve_values_and_convert_timestamps_to_utc(
    spark, tables, output_dir
):
    body = item(
        candles=[
            make_bar(1.0, high="Infinity", volume=None),
            make_bar(2.0, close="2.0", amount=7),
        ],
        timestamps=[
            "2025-03-30T04:30:00.25+02:00",
            "2025-03-29T23:00:00.1234567-05:30",
        ],
        prediction_timestamps=["2025-03-31T00:00:00Z"],
    )
    result = requests.request_candle_rows(
        spark, tables.put("forecast_requests", [request(1, body)]), output_dir
    )
    assert rows(result, "pos", "ts", "high", "close", "volume", "amount") == [
        (0, datetime(2025, 3, 30, 2, 30, 0, 250_000), math.inf, 1.0, None, 0.0),
        (1, datetime(2025, 3, 30, 4, 30, 0, 123_456), 2.02, 2.0, 10.0, 7.0),
    ]
    assert rows(spark.read.parquet(f"{output_dir}/request_horizons"), "step", "ts") == [
        (1, datetime(2025, 3, 31))
    ]


def test_null_override_uses_default_only_when_fill_is_enabled(spark, tables):
    records = [
        request(1, item()),
        request(2, item(overrides=overrides(pred_len=2, sample_count=None))),
    ]
    input_dir = tables.put("forecast_requests", records)
    columns = (
        "request_no",
        "overridden",
        "pred_len",
        "sample_count",
        "pred_len_mismatch",
        "work_units",
    )
    assert rows(requests.resolved_parameters(spark, input_dir), *columns) == [
        (1, False, 120, 1, True, 10),
        (2, True, 2, None, False, None),
    ]
    filled_df = requests.resolved_parameters(spark, input_dir, fill_null_overrides=True)
    assert rows(filled_df, *columns)[1] == (2, True, 2, 1, False, 10)


def test_cache_compares_parsed_values(spark, tables):
    body = item([100.0], steps=1)
    equivalent_body = {
        **dict(reversed(body.items())),
        "series_id": "B",
        "candles": [make_bar(open="1e2", amount=0)],
        "timestamps": [at(hours=1).isoformat() + "+01:00"],
        "overrides": overrides(),
    }
    records = [
        request(1, body, sent_at=at(0)),
        request(2, json.dumps(equivalent_body, indent=2), sent_at=at(599.5)),
        request(3, body, sent_at=at(600)),
        request(4, body, sent_at=at(600)),
        request(5, {**body, "candles": [make_bar(amount=None)]}, sent_at=at(601)),
        request(6, body, sent_at=at(601), service="stage"),
        request(7, [body], sent_at=at(601)),
    ]
    assert assert_matches_sql(
        spark, tables.put("forecast_requests", records), "request_cache_hits"
    ) == [
        (1, False, 1, 0.0),
        (2, True, 1, 599.5),
        (3, False, 3, 0.0),
        (4, True, 3, 0.0),
        (5, False, 5, 0.0),
        (6, False, 6, 0.0),
        (7, False, 7, 0.0),
    ]


def test_canary_split_is_ten_percent_and_deterministic(spark, tables, output_dir):
    records = [request(request_no, None) for request_no in range(4000)]
    input_dir = tables.put("forecast_requests", records + records[:50])
    variants = dict(
        rows(
            requests.canary_split(spark, input_dir, output_dir), "request_no", "variant"
        )
    )
    canary_ids = sorted(
        request_no for request_no, variant in variants.items() if variant == "canary"
    )
    assert (
        len(variants) == 4000
        and abs(len(canary_ids) - 400) <= 1.5 * math.sqrt(4000) + 2
    )
    canary_df = spark.read.parquet(f"{output_dir}/replay_requests/variant=canary")
    assert rows(canary_df, "request_no") == [(request_no,) for request_no in canary_ids]
    assert (
        dict(
            rows(
                requests.canary_split(spark, input_dir, seed=1), "request_no", "variant"
            )
        )
        != variants
    )
    subset_df = requests.canary_split(
        spark, tables.put("forecast_requests", records[::-7])
    )
    assert all(
        variants[request_no] == variant
        for request_no, variant in rows(subset_df, "request_no", "variant")
    )
