"""Fuzz request validation with mutated synthetic bodies, comparing against a pure-Python reference implementation."""

import json
import random
import re
from datetime import UTC, datetime

import pytest

from tests.support import item, overrides, request, rows
from wickwatch.functions.candles import PRICE_COLUMNS, SIZE_COLUMNS
from wickwatch.plans import requests
from wickwatch.settings import BATCH_ROUTE, PARAMETER_NAMES, INTEGER_PARAMETERS

EDGE_CASE_VALUES = [
    *(None, True, 0, -0.0, -1, 2.5, 100, 1e308, 10**30, [], [1], {}, {"open": 1}),
    *(
        "",
        "null",
        "100",
        "1e2",
        "1_0",
        "0x10",
        "1d",
        "NaN",
        "Infinity",
        "-Infinity",
        "行情",
    ),
    *(
        "2025-03-30T02:00:30Z",
        "2025-03-30T09:09:00+07:00",
        "2025-03-30 02:00:30",
        "2025-03-30T24:00:00",
    ),
]
NUMBER_PATTERN = re.compile(r"-?(\d+(\.\d+)?(e\d+)?|Infinity)|NaN")
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
)


class InvalidRequestError(Exception):
    pass


def require(condition):
    if not condition:
        raise InvalidRequestError


def parse_number(value):
    require(
        type(value) in (int, float)
        or (isinstance(value, str) and NUMBER_PATTERN.fullmatch(value))
    )
    return float(value)


def read_time(value):
    require(isinstance(value, str) and TIMESTAMP_PATTERN.fullmatch(value))
    time = datetime.fromisoformat(value)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def read_candle(value):
    require(isinstance(value, dict))
    open_, high, low, close = (parse_number(value.get(name)) for name in PRICE_COLUMNS)
    sizes = [
        None if value.get(name, 0) is None else parse_number(value.get(name, 0))
        for name in SIZE_COLUMNS
    ]
    require(
        0 < low <= open_ <= high
        and low <= close <= high
        and all(size is None or size >= 0 for size in sizes)
    )
    return open_, high, low, close, *sizes


def parse_list(value, parse_entry):
    require(isinstance(value, list) and value)
    return [parse_entry(entry) for entry in value]


def parse_parameters(value):
    value = overrides() if value is None else value
    require(isinstance(value, dict) and value.keys() >= set(PARAMETER_NAMES))
    parsed = {
        name: None if value[name] is None else parse_number(value[name])
        for name in PARAMETER_NAMES
    }
    require(
        all(
            parsed[name] is None or parsed[name].is_integer()
            for name in INTEGER_PARAMETERS
        )
    )
    return repr(
        [None if number is None else number + 0.0 for number in parsed.values()]
    )


def parse_item(value, is_batch):
    """Return the item's timestamped candles and its parameters, serialized so that NaN values compare equal."""
    require(isinstance(value, dict))
    require(
        isinstance(value.get("series_id"), str)
        or (value.get("series_id") is None and not is_batch)
    )
    candles = parse_list(value.get("candles"), read_candle)
    times, horizon = (
        parse_list(value.get(key), read_time)
        for key in ("timestamps", "prediction_timestamps")
    )
    require(
        len(times) == len(candles) and times + horizon == sorted({*times, *horizon})
    )
    return [(time, *values) for time, values in zip(times, candles)], parse_parameters(
        value.get("overrides")
    )


def accepted_candles(sent):
    """Return (item_pos, pos, ts, *prices, *sizes) for each candle, or an empty list if the request is rejected."""
    is_batch = sent["route"] == BATCH_ROUTE
    try:
        body = json.loads(sent["body"])
        items = parse_list(
            body.get("items") if is_batch else [body],
            lambda value: parse_item(value, is_batch),
        )
        require(len({parameters for _, parameters in items}) == 1)
    except (InvalidRequestError, json.JSONDecodeError):
        return []
    return [
        (item_pos, pos, *values)
        for item_pos, (candles, _) in enumerate(items)
        for pos, values in enumerate(candles)
    ]


def json_locations(value):
    """Recursively yield every (container, key) pair in a JSON value."""
    for key in list(value) if isinstance(value, dict) else range(len(value)):
        yield value, key
        if isinstance(value[key], (dict, list)):
            yield from json_locations(value[key])


def make_fuzzed_request(request_no, rng):
    items = [
        item(overrides=overrides()) if rng.random() < 0.5 else item() for _ in range(2)
    ]
    body = items if request_no % 2 else items[0]
    for container, key in rng.sample(
        list(json_locations(body)), rng.choice([0, 1, 1, 1, 2])
    ):
        container[key] = rng.choice(EDGE_CASE_VALUES)
        if isinstance(container, dict) and rng.random() < 0.1:
            del container[key]
    record = request(request_no, body)
    if rng.random() < 0.1:
        text = record["body"]
        record["body"] = rng.choice(
            [text[: text.rfind("}", 0, -1) + 1], text + "}", text * 2]
        )
    return record


@pytest.fixture(scope="module")
def sent():
    rng = random.Random(1)
    return [make_fuzzed_request(request_no, rng) for request_no in range(6000)]


@pytest.fixture(scope="module")
def folder(module_tables, sent):
    return module_tables.put("forecast_requests", sent)


def test_accepted_requests_and_values_match_reference(spark, folder, sent):
    expected = [
        (record["request_no"], *row)
        for record in sent
        for row in accepted_candles(record)
    ]
    actual = rows(requests.request_candle_rows(spark, folder).drop("series_id"))
    assert [
        sent[request_no]
        for request_no in {row[0] for row in actual} ^ {row[0] for row in expected}
    ] == []
    assert actual == expected


def test_requests_with_violations_match_invalid_requests(spark, folder):
    invalid_df = requests.request_quarantine(spark, folder).filter("status_code = 422")
    assert set(rows(requests.request_violations(spark, folder), "request_no")) == set(
        rows(invalid_df, "request_no")
    )
