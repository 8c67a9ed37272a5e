"""Test the gateway API call and host health jobs on random rows with ties, nulls and unusual names."""

import math
import random
from collections import defaultdict

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    make_call,
    make_instance,
    rows,
    sample,
    fetch_sorted_sql_rows,
)
from wickwatch.functions.metrics import CONCURRENT_REQUESTS
from wickwatch.functions.numeric import GIGABYTE, MEGABYTE
from wickwatch.plans import traffic
from wickwatch.plans.traffic_sql import CALLS
from wickwatch.settings import BATCH_ROUTE, SINGLE_ROUTE


def generate_edge_case_calls(seed):
    rng = random.Random(seed)
    choices = {
        "request_id": [None, "", "retry", "Retry", "retry ", *map(str, range(20))],
        "client_host": [
            None,
            "",
            "::1",
            "127.0.0.1",
            "10.0.0.1",
            "10.0.0.2",
            "10.0.0.3",
        ],
        "container": [
            None,
            None,
            "",
            "web",
            "Web",
            " web",
            "scheduler",
            "unknown",
            "行情",
        ],
        "device_header": [None, "GPU", "cpu", " gpu", "tpu"],
        "path": [SINGLE_ROUTE] * 4
        + [
            BATCH_ROUTE,
            "/x/V1/Predict/Batch/",
            "/v1/healthz",
            "/v1/metrics/x",
            "/metrics",
        ],
        "status_code": [200] * 6 + [500, 504, 403, 413, 422, 429, 503, None],
        "latency_ms": [
            None,
            0.0,
            0.0004,
            0.0006,
            50.0,
            1000.0,
            15_000.0,
            60_000.0,
            240_000.0,
            2e8,
            123.456,
            4999.9,
        ],
        "model_inference_ms": [None, 0.0, 100.0, 731.5],
        "input_rows": [None, 50, 400, 2048],
        "request_size_bytes": [None, 5 * MEGABYTE, 10 * MEGABYTE, 10 * MEGABYTE + 1],
    }
    calls = []
    for call_id in range(3000):
        instance_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7])
        seconds = (
            rng.choice([0, 1770, 79_170])
            + rng.randrange(60)
            + rng.choice([0, 0, 0.000001, 0.5])
        )
        calls.append(
            make_call(
                call_id,
                seconds,
                instance_id=instance_id,
                service=["live", "live", "live", "live", "open", "closed", "unlisted"][
                    instance_id - 1
                ],
                received_at=at(rng.randrange(100_000)),
                **{name: rng.choice(values) for name, values in choices.items()},
            )
        )
    return calls + calls[::5]


def generate_edge_case_reports(seed):
    rng = random.Random(seed)

    def generate_sizes(*fields):
        values = [
            None,
            0,
            100,
            1000,
            MEGABYTE // 8,
            3 * MEGABYTE // 8,
            3 * GIGABYTE,
            5 * GIGABYTE,
        ]
        return (
            None
            if rng.random() < 0.2
            else {name: rng.choice(values) for name in fields}
        )

    reports = [
        {
            "report_id": report_id,
            "instance_id": rng.choice([1, rng.randrange(200)]),
            "service": "live",
            "ts": at(hours=rng.randrange(30)),
            "uptime_seconds": float(rng.randrange(4) * 600),
            "model_loaded": rng.random() < 0.5,
            "cpu_percent": rng.choice([None, 49.9, 50.0, 70.0, 90.0, 95.0, 98.0, 98.1]),
            "memory": generate_sizes("process_bytes", "total_bytes", "available_bytes"),
            "disk": generate_sizes("total_bytes", "free_bytes"),
        }
        for report_id in range(1000)
    ]
    return reports + reports[::5]


@pytest.fixture(scope="module")
def odd_dir(module_tables):
    module_tables.put(
        "services",
        [
            {
                "service": "live",
                "container_whitelist": "\tweb , ,unknown,db ",
                "rate_limit_per_minute": 20,
                "max_request_size_mb": 5,
                "inference_timeout_s": 60,
            },
            {
                "service": "open",
                "security_enabled": False,
                "rate_limit_enabled": False,
                "rate_limit_per_minute": 1,
            },
            {
                "service": "closed",
                "container_whitelist": "",
                "rate_limit_per_minute": 0,
            },
        ],
    )
    module_tables.put(
        "dns_records",
        [
            {"ip": "10.0.0.1", "hostname": "db"},
            {"ip": "10.0.0.2"},
            {"ip": "::1", "hostname": "x"},
        ],
    )
    module_tables.put(
        "instances",
        [
            make_instance(1),
            make_instance(2, variant="canary", started_at=at(10)),
            make_instance(3, release_id=2, started_at=at(1800)),
            make_instance(8, release_id=3, started_at=at(1800)),
            make_instance(4, release_id=4, started_at=at(days=1, seconds=-7300)),
            make_instance(5, release_id=5, service="open"),
        ],
    )
    concurrency_samples = [
        sample(CONCURRENT_REQUESTS, seconds, seconds % 7, instance_id=instance_id)
        for instance_id in (1, 2, 5)
        for seconds in (-270, 40, 1800)
    ]
    module_tables.put("metric_samples", concurrency_samples)
    module_tables.put("health_reports", generate_edge_case_reports(seed=2))
    return module_tables.put("api_calls", generate_edge_case_calls(seed=1))


@pytest.mark.parametrize(
    "name",
    [
        "access_audit",
        "rate_limit_audit",
        "timeout_audit",
        "size_limit_audit",
        "request_metrics",
        "request_histograms",
        "request_rates",
        "requests_in_flight",
        "latency_percentiles",
        "status_code_profile",
        "slowest_requests",
        "lane_attribution",
        "slo_report",
        "canary_comparison",
        "release_error_shift",
        "latency_load_correlation",
        "latency_by_concurrency",
        "batching_opportunities",
        "health_status",
        "resource_slo_report",
        "memory_growth_trend",
        "stream_request_rates",
        "stream_rate_limit",
    ],
)
def test_edge_case_rows_match_reference_sql(spark, odd_dir, name):
    assert assert_matches_sql(spark, odd_dir, name)


def test_attempts_are_numbered_per_request_id(spark, odd_dir):
    result = traffic.request_id_assignment(spark, odd_dir)
    reference_query = f"""
        WITH {CALLS}
        SELECT call_id, request_id, false, row_number() OVER (same_id ORDER BY started_at, call_id),
            count(*) OVER same_id
        FROM calls WHERE request_id <> '' WINDOW same_id AS (PARTITION BY request_id)"""
    assert rows(result.filter("NOT id_created")) == fetch_sorted_sql_rows(
        odd_dir, reference_query
    )
    assert result.count() == 3000 and set(
        rows(result.filter("id_created"), "attempt_no", "attempts")
    ) == {(1, 1)}


def test_generated_ids_are_deterministic_and_do_not_collide_with_request_ids(
    spark, tables
):
    calls = [make_call(1), make_call(2, request_id="")]
    for call_id in (3, 4):
        ids = dict(
            rows(
                traffic.request_id_assignment(spark, tables.put("api_calls", calls)),
                "call_id",
                "trace_id",
            )
        )
        calls.append(make_call(call_id, request_id=ids[1]))
    final_ids = dict(
        rows(
            traffic.request_id_assignment(spark, tables.put("api_calls", calls)),
            "call_id",
            "trace_id",
        )
    )
    assert len(set(final_ids.values())) == 4 and final_ids[2] == ids[2]


def test_approx_percentiles_are_within_rank_error_bounds(spark, tables):
    rng = random.Random(3)
    calls = [
        make_call(n, rng.choice([0, 3600, 86_400]), latency_ms=rng.expovariate(0.01))
        for n in range(30_000)
    ]
    calls.append(make_call(30_000, 7200))
    latencies = defaultdict(list)
    for call in calls:
        for period in (
            f"{call['started_at']:%Y-%m-%d %H}",
            f"{call['started_at']:%Y-%m-%d}",
            "all",
        ):
            latencies[period].append(call["latency_ms"])
    data_dir = tables.put(
        "api_calls", [*calls, *calls[:500], make_call(30_001, latency_ms=None)]
    )
    result = rows(
        traffic.latency_percentiles_approx(spark, data_dir).drop("service", "route")
    )
    assert [row[:3] for row in result] == [
        (key, len(values), max(values)) for key, values in sorted(latencies.items())
    ]
    for period, count, _, *estimates in result:
        sorted_latencies = sorted(latencies[period])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                sorted_latencies[min_rank - 1]
                <= estimate
                <= sorted_latencies[max_rank - 1]
            )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark, tables
):
    calls = [
        make_call(n, n % 2 * 86_400, request_id=f"id{n}", container=f"c{n % 51}")
        for n in range(40_000)
    ]
    calls.append(make_call(40_000, service="quiet", request_id=""))
    result = rows(
        traffic.distinct_callers_approx(spark, tables.put("api_calls", calls))
    )
    reference_query = f"""
        WITH {CALLS}
        SELECT coalesce(service, '*'), coalesce(day, 'all'), count(DISTINCT caller),
            count(DISTINCT nullif(request_id, ''))
        FROM (SELECT *, started_at::DATE::VARCHAR AS day FROM calls) GROUP BY CUBE (service, day)"""
    for estimated, exact in zip(
        result, fetch_sorted_sql_rows(tables.path, reference_query), strict=True
    ):
        assert estimated[:2] == exact[:2] and estimated[2:] == pytest.approx(
            exact[2:], rel=0.05, abs=2
        )
    assert (
        rows(
            traffic.distinct_callers_approx(
                spark, tables.put("api_calls", calls[::-3] + calls)
            )
        )
        == result
    )


def test_slo_report_rerun_overwrites_only_requested_day(spark, tables, output_dir):
    def compute_daily_medians(latency_ms, **options):
        data_dir = tables.put(
            "api_calls",
            [make_call(day, day * 86_400, latency_ms=latency_ms) for day in range(3)],
        )
        report = traffic.slo_report(spark, data_dir, output_dir, **options).filter(
            "indicator = 'p50'"
        )
        return [row[1:] for row in rows(report, "report_date", "value", "band")]

    assert compute_daily_medians(500.0) == [(0.5, "target")] * 3
    assert compute_daily_medians(5000.0, day="2025-03-31") == [
        (0.5, "target"),
        (5.0, "degraded"),
        (0.5, "target"),
    ]
