"""Test the log jobs on edge-case input. All log lines, tracebacks and IP addresses are synthetic."""

import json

import pytest

from tests.support import assert_matches_sql, make_log_line, make_raw_log_line, rows
from wickwatch.plans import logs

VALID_RECORD = {
    "timestamp": "2025-03-30 02:00:00,000",
    "level": "INFO",
    "message": "fine",
}
INVALID_LINES = {
    "": "no_json_object",
    "starting worker": "no_json_object",
    "[]": "no_json_object",
    json.dumps(VALID_RECORD)[:-2]: "no_json_object",
    json.dumps(VALID_RECORD) * 2: "no_json_object",
    json.dumps({**VALID_RECORD, "level": 20}): "no_level",
    json.dumps({**VALID_RECORD, "message": {"text": "fine"}}): "no_message",
    json.dumps(
        {**VALID_RECORD, "timestamp": "2025-02-30 02:00:00,000"}
    ): "no_timestamp",
    json.dumps({**VALID_RECORD, "timestamp": "2025-03-30 02:00:00"}): "no_timestamp",
}
CHAINED_TRACEBACK = "Traceback:\nKeyError: 1\n\nDuring handling, another exception occurred:\nOSError: Out Of Memory: 12 of 3456\n\n"
UNAUTHORIZED_MESSAGE = "Unauthorized access attempt from container: {} (IP: {})"
STARTING = "initializing predictor manager"
READY = "predictor manager ready"
CLOSING = "request completed"
RECORDS = [
    (0, "single prediction completed", {"request_id": "a", "latency_ms": 10.25}),
    (5, CLOSING, {"request_id": "a", "latency_ms": 12.5, "status_code": 200}),
    (5, CLOSING, {"request_id": "a", "latency_ms": 99, "status_code": 500}),
    (5, "batch prediction completed", {"request_id": "a", "latency_ms": "7"}),
    (19, "batch prediction timeout", {"request_id": "a", "latency_ms": True}),
    (21, CLOSING, {"request_id": "a", "status_code": "504"}),
    (30, "single prediction failed", {"request_id": "b"}),
    (29.999, CLOSING, {"request_id": "b"}),
    (35.001, CLOSING, {"request_id": "b"}),
    (31, CLOSING, {"request_id": "b", "instance_id": 2}),
    (40, "single prediction completed", {}),
    (40, CLOSING, {}),
    (
        50,
        "failed 3 times",
        {"level": "ERROR", "exc_info": CHAINED_TRACEBACK, "error_type": "Ignored"},
    ),
    (51, "failed 44 times", {"level": "CRITICAL", "exc_info": "\n\n"}),
    (52, "TIMEOUT after timeout", {"level": "ERROR", "exc_info": "KeyboardInterrupt"}),
    (
        53,
        "rate  limit",
        {"level": "ERROR", "error_type": "Busy", "error_message": "٣ of 7"},
    ),
    (54, "timeout", {"level": "error"}),
    (
        60,
        UNAUTHORIZED_MESSAGE.format('a "b" (IP: c)\n行情', "10.0.0.1"),
        {"level": "WARNING"},
    ),
    (61, UNAUTHORIZED_MESSAGE.format("", "unknown"), {}),
    (62, UNAUTHORIZED_MESSAGE.format("x", "y") + "\n", {}),
    (100, READY, {}),
    (3500, STARTING, {}),
    (3800, READY, {}),
    (3900, STARTING, {}),
    (20_000, STARTING, {}),
    (20_300.001, READY, {}),
    (20_300.001, STARTING, {}),
]


@pytest.fixture(scope="module")
def lines():
    valid_lines = [
        make_log_line(n, seconds, message, **fields)
        for n, (seconds, message, fields) in enumerate(RECORDS)
    ]
    valid_lines[1]["line"] = valid_lines[1]["line"].replace(
        "request completed", "\\u0072equest completed"
    )
    return valid_lines + [
        make_raw_log_line(100 + n, line) for n, line in enumerate(INVALID_LINES)
    ]


@pytest.fixture(scope="module")
def log_dir(module_tables, lines):
    return module_tables.put("service_logs", lines + lines[::-2])


def test_ingest_deduplicates_and_quarantines_invalid_lines(
    spark, tables, log_dir, lines, output_dir
):
    logs.log_ingest(spark, tables.put("service_logs", lines[::2]), output_dir)
    for _ in range(2):
        assert len(assert_matches_sql(spark, log_dir, "log_ingest", output_dir)) == len(
            RECORDS
        )
    assert rows(
        spark.read.parquet(f"{output_dir}/unparsed_lines"), "line", "reason"
    ) == sorted(INVALID_LINES.items())


def test_traces_join_earliest_completion_within_five_seconds(spark, log_dir):
    assert assert_matches_sql(spark, log_dir, "request_traces") == [
        (0, "a", "single", "completed", True, 200, 10.25, 12.5, 2.25),
        (3, "a", "batch", "completed", True, 200, None, 12.5, None),
        (4, "a", "batch", "timeout", True, None, None, None, None),
        (6, "b", "single", "failed", False, None, None, None, None),
    ]


def test_streaming_traces_emit_all_matching_pairs(spark, log_dir, output_dir):
    pairs = assert_matches_sql(spark, log_dir, "stream_request_traces", output_dir)
    assert [pair[:2] for pair in pairs] == [(0, 1), (0, 2), (3, 1), (3, 2)]
    assert rows(
        spark.read.parquet(f"{output_dir}/unparsed_lines"), "line", "reason"
    ) == sorted(INVALID_LINES.items())


def test_error_patterns_use_the_last_exception(spark, log_dir):
    assert [
        row[1:3] for row in assert_matches_sql(spark, log_dir, "error_patterns")
    ] == [
        ("Busy", "٣ of #"),
        ("KeyboardInterrupt", ""),
        ("OSError", "Out Of Memory: # of #"),
        ("unknown", "failed # times"),
    ]


def test_search_filters_by_level_and_phrases(spark, log_dir):
    matches = assert_matches_sql(spark, log_dir, "log_search")
    assert [row[:2] for row in matches] == [
        (12, "out of memory"),
        (14, "timeout"),
        (17, "unauthorized access"),
    ]
    result = logs.log_search(
        spark, log_dir, level="info", phrases=["Prediction T", "(ip: un", ".*"]
    )
    assert rows(result, "line_id", "phrase") == [(4, "Prediction T"), (18, "(ip: un")]
    with pytest.raises(ValueError, match="level must be one of"):
        logs.log_search(spark, log_dir, level="LOUD")


def test_unauthorized_container_names_are_parsed_up_to_last_ip_field(spark, log_dir):
    sources = assert_matches_sql(spark, log_dir, "unauthorized_sources")
    assert [row[:2] for row in sources] == [
        ("", "unknown"),
        ('a "b" (IP: c)\n行情', "10.0.0.1"),
    ]


def test_startup_completes_only_if_next_event_is_ready(spark, log_dir):
    startups = assert_matches_sql(spark, log_dir, "startup_times")
    assert [(row[2], *row[4:]) for row in startups] == [
        (1, 300.0, True),
        (2, None, False),
        (3, 300.001, False),
        (4, None, False),
    ]
