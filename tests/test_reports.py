"""Test reports and their side-output tables against hand-computed values. All input data is synthetic."""

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_bar,
    make_call,
    candle,
    make_instance,
    item,
    make_log_line,
    request,
    rows,
    sample,
)
from wickwatch.functions import metrics
from wickwatch.plans import (
    alerts,
    audits,
    benchmarks,
    candles,
    capacity,
    forecasts,
    releases,
    requests,
    traffic,
)
from wickwatch.plans.metrics import histogram_means
from wickwatch.settings import SINGLE_ROUTE


@pytest.fixture
def stored(spark, output_dir):
    return lambda table, *columns: rows(
        spark.read.parquet(f"{output_dir}/{table}"), *columns
    )


def test_duplicate_json_key_handling_is_session_independent(spark, tables):
    def add_duplicate_keys(record):
        return {**record, "body": record["body"].replace("{", '{"note":1,"note":2,')}

    bodies = [
        item(candles=[make_bar(), make_bar(), make_bar(volume=None)]),
        item(candles=[make_bar(), make_bar(), make_bar(low=100.5)]),
    ]
    data_dir = tables.put(
        "forecast_requests",
        [add_duplicate_keys(request(n, body)) for n, body in enumerate(bodies)],
    )
    lazy_summary_df = requests.request_input_summary(spark.newSession(), data_dir)
    outcomes_df = requests.request_quarantine(spark.newSession(), data_dir)
    assert rows(outcomes_df, "request_no", "outcome") == [
        (0, "accepted"),
        (1, "invalid"),
    ]
    violations_df = requests.request_violations(spark.newSession(), data_dir)
    assert rows(violations_df, "request_no", "item_pos", "rule", "field", "idx") == [
        (1, 0, "ohlc", "low", 2)
    ]
    assert rows(lazy_summary_df, "request_no") == [(0,)]


def test_failure_rate_includes_calls_without_latency(spark, tables):
    calls = [
        make_call(1),
        make_call(2, 10, status_code=504, latency_ms=None),
        make_call(3, 20, status_code=500, latency_ms=0.0),
    ]
    result = capacity.latency_by_concurrency(spark, tables.put("api_calls", calls))
    assert_same_rows(
        rows(result, "load", "calls", "failure_rate", "p50"),
        [("alone", 3, 2 / 3, 0.05)],
    )


def test_in_flight_counts_are_unchanged_when_skewed_block_is_split(
    spark, tables, monkeypatch
):
    monkeypatch.setattr("wickwatch.operators.calls.HEAVY_BLOCK_MIN_BYTES", 0)
    monkeypatch.setattr("wickwatch.operators.calls.BURST_EVENTS", 10)
    burst = [
        make_call(n, 9.99 + n / 2000, latency_ms=2.0, instance_id=n % 2)
        for n in range(100)
    ]
    result = traffic.requests_in_flight(
        spark,
        tables.put("api_calls", [*burst, make_call(100, -15, latency_ms=60_000.0)]),
    )
    expected = [(n, min(n // 2, 1) + 1 + n % 2, min(n, 3) + 2) for n in range(100)]
    assert rows(result, "call_id", "on_instance", "in_fleet") == [
        *expected,
        (100, 1, 1),
    ]


def test_rebuilt_counters_match_scraped_metric_format(
    spark, tables, output_dir, stored
):
    calls = [
        make_call(1, 1, latency_ms=500.0),
        make_call(2, 2, status_code=500, latency_ms=250.0),
        make_call(3, 20, latency_ms=2000.0),
    ]
    traffic.request_metrics(
        spark,
        tables.put("api_calls", [*calls, calls[0], make_call(4, status_code=422)]),
        output_dir,
    )
    route_labels = [("route", SINGLE_ROUTE)]
    assert sorted(stored("request_samples", "name", "labels", "ts", "value")) == [
        (metrics.DURATION_COUNT, route_labels, at(15), 2.0),
        (metrics.DURATION_COUNT, route_labels, at(30), 3.0),
        (metrics.DURATION_SUM, route_labels, at(15), 0.75),
        (metrics.DURATION_SUM, route_labels, at(30), 2.75),
        (metrics.REQUESTS_TOTAL, [*route_labels, ("status", "error")], at(15), 1.0),
        (metrics.REQUESTS_TOTAL, [*route_labels, ("status", "success")], at(15), 1.0),
        (metrics.REQUESTS_TOTAL, [*route_labels, ("status", "success")], at(30), 2.0),
    ]
    assert stored("request_totals") == [
        (SINGLE_ROUTE, "error", 1),
        (SINGLE_ROUTE, "success", 2),
    ]
    data_dir = tables.put(
        "metric_samples",
        spark.read.parquet(f"{output_dir}/request_samples").toArrow().to_pylist(),
    )
    assert {row[-1] for row in rows(histogram_means(spark, data_dir))} == {2.0}


def test_access_decisions_and_security_events(spark, tables, output_dir, stored):
    tables.put(
        "services",
        [
            {"service": "live", "container_whitelist": " app ,,"},
            {"service": "open", "security_enabled": False},
        ],
    )
    tables.put("dns_records", [{"ip": "192.0.2.1", "hostname": "app"}])
    calls = [
        make_call(1, container="app", status_code=403),
        make_call(2, container="", client_host="192.0.2.1"),
        make_call(3, container="App"),
        make_call(4, client_host="::1", status_code=403),
        make_call(5, path="/v1/healthz"),
        make_call(6, service="open"),
    ]
    result = audits.access_audit(spark, tables.put("api_calls", calls * 2), output_dir)
    assert [
        row[1:] for row in rows(result, "call_id", "caller", "decision", "mismatch")
    ] == [
        ("app", "authorized", True),
        ("app", "authorized", False),
        ("App", "unauthorized", True),
        ("localhost", "unauthorized", False),
        ("unknown", "bypass", False),
        ("unknown", "disabled", False),
    ]
    events = [
        ("App", "unauthorized", 1),
        ("app", "authorized", 2),
        ("localhost", "unauthorized", 1),
    ]
    assert stored("security_events", "caller", "event", "events") == events


def test_rate_limit_hits_count_only_calls_over_limit(spark, tables, output_dir, stored):
    tables.put("services", [{"service": "live", "rate_limit_per_minute": 2}])
    call_times = [
        ("a", 0),
        ("a", 1),
        ("a", 59.999),
        ("a", 60),
        ("a", 61),
        ("a", 62),
        ("a", 63),
        ("b", 0),
        ("b", 1),
    ]
    calls = [
        make_call(n, seconds, container=caller)
        for n, (caller, seconds) in enumerate(call_times)
    ]
    audits.rate_limit_audit(spark, tables.put("api_calls", calls * 2), output_dir)
    assert stored("rate_limit_hits") == [("live", "a", 3)]


def test_context_scales(spark, tables, output_dir, stored):
    candles.normalised_context(
        spark,
        tables.put("candles", [candle(1, at(), 2.0), candle(2, at(60), 8.0)]),
        output_dir,
    )
    assert stored(
        "context_scales", "mean_close", "sd_close", "mean_volume", "sd_volume"
    ) == [(5.0, 3.0, 10.0, 0.0)]


def test_incremental_load_appends_candles_and_unusable_trades(
    spark, tables, output_dir, stored
):
    def load_trades(day, *trades):
        records = [
            dict(
                zip(("tick_id", "price", "quantity"), trade),
                series_id="A",
                ts=at(days=day),
            )
            for trade in trades
        ]
        return candles.ticks_to_candles(
            spark, tables.put("trade_ticks", records * 2), output_dir
        )

    load_trades(0, (1, 5.0, None), (2, 0.0, -1.0))
    assert rows(load_trades(1, (3, 6.0, 0.0), (4, 6.0, -1.0)), "ts", "close") == [
        (at(), 5.0),
        (at(days=1), 6.0),
    ]
    assert stored("unusable_trades", "tick_id", "reason") == [
        (2, "bad_price"),
        (4, "bad_quantity"),
    ]


def test_ar1_forecast_edge_cases(spark, tables):
    closes = {
        "halving": [18, 10, 6, 4],
        "doubling": [1, 2, 4, 8],
        "two pairs": [9, 5, 3],
        "flat before": [2, 2, 2, 7],
    }
    bars = [
        (key, minute, float(close))
        for key, values in closes.items()
        for minute, close in enumerate(values)
    ]
    candle_rows = [
        candle(n, at(minutes=minute), close, key)
        for n, (key, minute, close) in enumerate(bars)
    ]
    result = (
        forecasts.forecast_ar1(spark, tables.put("candles", candle_rows))
        .filter("step = 2")
        .drop("step")
    )
    expected = [
        ("doubling", 1, 7 / 3, 8 + 14 / 3),
        ("flat before", 1, 0, 7),
        ("halving", 0.5, 1, 2.5),
        ("two pairs", 1, 0, 3),
    ]
    assert_same_rows(rows(result), expected)


def test_health_warning_starts_at_ninety_percent_usage(spark, tables):
    def make_report(report_id, available_bytes, total_bytes, model_loaded):
        memory = {
            "process_bytes": 2**17,
            "total_bytes": total_bytes,
            "available_bytes": available_bytes,
        }
        return {"report_id": report_id, "model_loaded": model_loaded, "memory": memory}

    data_dir = tables.put(
        "health_reports",
        [
            make_report(1, 100, 1000, True),
            make_report(2, 101, 1000, False),
            make_report(3, 0, 0, True),
        ],
    )
    result = capacity.health_status(spark, data_dir)
    assert rows(
        result, "report_id", "status", "memory_status", "disk_status", "process_mb"
    ) == [
        (1, "healthy", "warning", None, 0.12),
        (2, "degraded", "healthy", None, 0.12),
        (3, "healthy", None, None, 0.12),
    ]


@pytest.fixture
def outages(tables):
    """Simulate downtime: instance 1 for three ticks (exactly the hold time), 2 for two, 3 only outside its trial."""
    tables.put(
        "instances",
        [
            make_instance(instance_id, release_id=instance_id)
            for instance_id in (1, 2, 3)
        ],
    )
    down_times = {1: (600, 630, 660), 2: (600, 630), 3: (60, 1830)}
    scrapes = [
        (instance_id, seconds)
        for instance_id in down_times
        for seconds in range(0, 1900, 30)
    ]
    samples = [
        sample(
            metrics.UP,
            seconds,
            float(seconds not in down_times[instance_id]),
            (),
            instance_id,
        )
        for instance_id, seconds in scrapes
    ]
    return tables.put("metric_samples", samples)


def test_release_checks_respect_trial_window_and_hold_time(spark, outages):
    gate_df = releases.release_gate(spark, outages).select(
        "release_id", "checks", "down_checks", "passed"
    )
    assert rows(gate_df) == [(1, 58, 3, False), (2, 58, 2, False), (3, 58, 0, True)]
    assert rows(releases.rollback_triggers(spark, outages)) == [(1, "down", at(660), 1)]


def test_notification_outbox(spark, outages, output_dir, stored):
    alerts.alert_notifications(spark, outages, output_dir)
    assert stored("notification_outbox") == [
        ("live", "service_down", at(670), "critical-alerts", 0, 1)
    ]


def test_incident_report_aggregates_calls_and_logs_within_window(
    spark, tables, outages, output_dir, stored
):
    calls = [
        make_call(1, 300, latency_ms=900.0),
        make_call(2, 300.001, container="b", status_code=500),
        make_call(3, 660, client_host="a", status_code=499),
        make_call(4, 660.001),
        make_call(5, 400, instance_id=2),
    ]
    tables.put("api_calls", calls * 2)
    lines = [
        (300, "early", "ERROR"),
        (301, "b", "WARNING"),
        (660, "a", "CRITICAL"),
        (400, "fine", "INFO"),
    ]
    tables.put(
        "service_logs",
        [make_log_line(n, *line[:2], level=line[2]) for n, line in enumerate(lines)]
        * 2,
    )
    alerts.incident_reports(spark, outages, output_dir)
    assert stored("incidents") == [
        (1, "service_down", "", at(600), at(660), "critical", 2, 1, 1, 2, "a", 2, "a")
    ]


def test_instance_service_frequency_ties_break_alphabetically(spark, tables):
    samples = [
        {**sample(metrics.UP, 30 * n, 0.0), "service": service}
        for n, service in enumerate("bcacb")
    ]
    assert rows(
        alerts.alert_evaluation(spark, tables.put("metric_samples", samples)), "service"
    ) == [("b",)]


@pytest.fixture
def suite(tables):
    def make_run(
        device, elapsed, mode="service", samples=1, status="success", load=None
    ):
        sizes = {"input_length": 50, "pred_length": 10, "sample_count": samples}
        return {
            "device": device,
            "call_mode": mode,
            "elapsed_time": elapsed,
            "status": status,
            "model_load_time": load,
            **sizes,
        }

    runs = [
        make_run("cpu", 8.0),
        make_run("cpu", 12.0),
        make_run("cpu", 22.0, samples=3),
        make_run("cpu", 8.0, "direct", load=30.0),
        make_run("cuda:0", 2.0),
        make_run("cuda:0", 0.0, samples=3),
        make_run("mps", 5.0),
        make_run("mps", None, status="failed"),
    ]
    return tables.put(
        "bench_runs",
        [
            {"run_id": n, "suite_id": 1, "started_at": at(), **run}
            for n, run in enumerate(runs)
        ],
    )


def test_bench_summary_and_run_reports(spark, suite, output_dir, stored):
    benchmarks.bench_report(spark, suite, output_dir)
    totals = [
        row[1:2] + row[4:]
        for row in stored("bench_summary")
        if row[2:4] == ("service", "all")
    ]
    expected = [
        ("cpu", 3, 0, 3, 14, 8, 22, 1.4, (10 / 8 + 10 / 12 + 10 / 22) / 3),
        ("cuda:0", 2, 0, 1, 2, 2, 2, 0.2, 5),
        ("mps", 2, 1, 1, 5, 5, 5, 0.5, 2),
    ]
    assert_same_rows(totals, expected)
    reports_df = spark.read.json(f"{output_dir}/run_reports")
    assert rows(reports_df, "run_id") == [(0,), (1,), (2,), (3,), (4,), (6,)]
    assert rows(
        reports_df.filter("run_id = 6"), "configuration.device", "performance.*"
    ) == [("mps", 5.0, 2.0, 0.5)]


def test_speedup_at_threshold_gets_lower_verdict(spark, suite, output_dir):
    expected = [("cuda:0", 5.0, "clear"), ("mps", 2.0, "limited")]
    assert (
        rows(
            benchmarks.bench_device_speedup(spark, suite, output_dir),
            "device",
            "speedup",
            "verdict",
        )
        == expected
    )
    comparisons_df = spark.read.json(f"{output_dir}/device_comparisons")
    assert (
        rows(
            comparisons_df,
            "configuration.device",
            "performance.speedup",
            "performance.verdict",
        )
        == expected
    )


def test_bench_grid_coverage_service_overhead_and_cost_fit(spark, suite):
    grid_df = benchmarks.bench_grid_coverage(spark, suite).filter("device = 'cuda:0'")
    assert rows(grid_df, "state", "runs", "best_elapsed") == [
        ("failed", 1, None),
        ("measured", 1, 2),
        *[("missing", 0, None)] * 6,
    ]
    overhead_df = benchmarks.bench_service_overhead(spark, suite).filter("calls = 10")
    assert_same_rows(
        rows(overhead_df), [(1, "cpu", 50, 10, 1, 10, 8, 10, 25, 0.2, 380, 130)]
    )
    assert_same_rows(
        rows(benchmarks.bench_cost_fit(spark, suite)),
        [(1, "cpu", 3, 0.01, 4, 12 / 13, 628)],
    )
