"""Windows over scraped samples, alerts and availability, on hand-made and on random, dirty samples."""

import math
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_instance,
    rows,
    sample,
)
from wickwatch.functions import metrics as names
from wickwatch.functions.clock import tick_to_timestamp
from wickwatch.functions.metrics import Selector
from wickwatch.functions.numeric import MEGABYTE
from wickwatch.operators import metric_windows
from wickwatch.operators.alerting import ALERT_RULES, Rule
from wickwatch.operators.metric_windows import MAX_PACKED_SAMPLES, series_windows
from wickwatch.operators.signals import compute_signals
from wickwatch.plans import alerts, dashboard, metrics
from wickwatch.session import default_settings
from wickwatch.sources.tables import read_table


def generate_dirty_samples(seed):
    """Three instances across a midnight that ends a month, in phases that make every rule fire and clear."""
    chance = random.Random(seed)
    found = []
    for instance_id in (1, 2, 3):
        totals = {}
        start = 162_000 + instance_id * 900
        for time in range(start, start + 7200, 15):
            phase = (time - start) // 1800
            if chance.random() < 0.003:
                totals.clear()
            if chance.random() < 0.05 or 3000 < time - start < 3000 + instance_id * 130:
                continue
            gains = [
                (
                    names.REQUESTS_TOTAL,
                    {"route": "/a", "status": "success"},
                    0 if phase == 2 else 20,
                ),
                (
                    names.REQUESTS_TOTAL,
                    {"route": "/a", "status": "error"},
                    4 if phase == 1 else 0,
                ),
                (names.REQUESTS_TOTAL, {"route": "/b", "status": "success"}, 3),
                (names.TIMEOUTS_TOTAL, {"endpoint": "/a"}, 1 if phase == 3 else 0),
                (
                    names.SECURITY_EVENTS_TOTAL,
                    {"event": "unauthorized", "container": "x=y,z"},
                    3 + phase,
                ),
                *(
                    (names.RATE_LIMIT_HITS_TOTAL, {"container": name}, 10 * phase + 8)
                    for name in "abcdeé"
                ),
                ("api_model_inference_seconds_sum", {"endpoint": "/a"}, 9),
                ("api_model_inference_seconds_count", {"endpoint": "/a"}, phase),
                *(
                    (name, {key: "/a", "le": le}, gain if phase % 2 else 20)
                    for name, key in (
                        (names.DURATION_BUCKETS, "route"),
                        (names.INFERENCE_BUCKETS, "endpoint"),
                    )
                    for le, gain in (("0.5", 1), ("5.0", 6), ("10.0", 14), ("+Inf", 20))
                ),
            ]
            values = [
                (names.UP, {}, float(not (phase == 3 and time % 900 < 200))),
                (names.CONCURRENT_REQUESTS, {}, chance.randint(19, 90) if phase else 1),
                (names.MEMORY_USAGE, {"name": "a_forecast-api_1"}, 88 + 3 * phase),
                (
                    names.MEMORY_LIMIT,
                    {"name": "a_forecast-api_1"},
                    0 if instance_id == 2 else 100,
                ),
                (names.MEMORY_USAGE, {"name": "proxy"}, 99),
                (names.MEMORY_LIMIT, {"name": "proxy"}, 100),
            ]
            for name, labels, most in gains:
                key = (name, *labels.values())
                totals[key] = totals.get(key, 0) + chance.randint(0, most)
                values.append((name, labels, totals[key]))
            scraped = time + chance.choice([0, 0, 0.000001, 1.5])
            for name, labels, value in values:
                deliveries = [
                    [value],
                    [],
                    [None],
                    [math.nan, value],
                    [math.inf],
                    [value, value - 1],
                ]
                for shown in chance.choices(deliveries, [60, 1, 1, 1, 1, 2])[0]:
                    shuffled = chance.sample(sorted(labels.items()), len(labels))
                    found.append(sample(name, scraped, shown, shuffled, instance_id))
    chance.shuffle(found)
    return found


@pytest.fixture(scope="module")
def dirty_dir(module_tables):
    module_tables.put(
        "instances",
        [
            make_instance(n, release_id=n // 2, started_at=at(162_000 + n * 1801.5))
            for n in range(1, 5)
        ],
    )
    return module_tables.put("metric_samples", generate_dirty_samples(seed=1))


@pytest.mark.parametrize(
    "name",
    [
        "counter_rates",
        "failure_ratios",
        "histogram_quantiles",
        "histogram_means",
        "instant_values",
        "gauge_windows",
        "top_rate_limited",
        "label_values",
        "service_outages",
        "error_budget",
        "alert_notifications",
        "alert_review",
        "dashboard_panels",
        "release_gate",
        "rollback_triggers",
        "stream_counter_increase",
        "stream_alert_state",
    ],
)
def test_dirty_samples_agree_with_sql(spark, dirty_dir, name):
    assert assert_matches_sql(spark, dirty_dir, name)


@pytest.mark.parametrize(
    "name, limit",
    [
        ("counter_rates", 300),
        ("gauge_windows", 100),
        ("instant_values", 100),
        ("dashboard_panels", 300),
    ],
)
def test_series_too_dense_for_an_array_give_the_same_results(
    spark, dirty_dir, monkeypatch, name, limit
):
    monkeypatch.setattr("wickwatch.operators.metric_windows.MAX_PACKED_SAMPLES", limit)
    assert assert_matches_sql(spark, dirty_dir, name)


def test_a_dense_series_in_a_small_file_is_kept_out_of_arrays(spark, tmp_path):
    count = MAX_PACKED_SAMPLES + 1
    spark.range(count).selectExpr(
        "1L AS instance_id",
        "'jobs_total' AS name",
        "map('route', 'a') AS labels",
        "timestampadd(MICROSECOND, id + 1, TIMESTAMP_NTZ '2025-03-31 00:00:00') AS ts",
        "double(id) AS value",
    ).write.parquet(str(tmp_path / "samples"))
    windows = series_windows(
        spark.read.parquet(str(tmp_path / "samples")), ["increase", "points"]
    )
    assert "dense" in windows._jdf.queryExecution().optimizedPlan().toString()
    assert rows(windows, "increase", "points") == [(count - 1, count)] * 10


def test_every_rule_fires_on_the_dirty_samples(spark, dirty_dir):
    episodes = assert_matches_sql(spark, dirty_dir, "alert_evaluation")
    assert {episode[1] for episode in episodes} == {rule.name for rule in ALERT_RULES}


def test_a_window_includes_its_end_only_and_survives_a_restart(spark, tables):
    points = [(0, 10.0), (150, 25.0), (300, 4.0)]
    folder = tables.put(
        "metric_samples", [sample("jobs_total", time, value) for time, value in points]
    )
    assert rows(metrics.counter_rates(spark, folder), "ts", "increase", "resets") == [
        *((at(time), 15.0, 0) for time in range(150, 300, 30)),
        *((at(time), 4.0, 1) for time in range(300, 450, 30)),
    ]


def test_a_huge_value_does_not_swamp_later_increases(spark, tables):
    values = [1e300, 1.0, 3.0, 0.5, 0.75] + [1.0] * 30
    folder = tables.put(
        "metric_samples",
        [sample("jobs_total", 3400 + 20 * n, v) for n, v in enumerate(values)],
    )
    assert {0.0, 0.5} <= {
        row[4] for row in assert_matches_sql(spark, folder, "counter_rates")
    }


def test_quantiles_interpolate_and_stop_at_the_largest_bound(spark, tables):
    histograms = {
        "plain": {"1": 40, "2": 96, "+Inf": 100},
        "not cumulative": {"1": 60, "2": 50, "4": 100, "+Inf": 90},
        "no finite bucket": {"+Inf": 5},
        "no total": {"1": 5},
        "empty": {"1": 0, "+Inf": 0},
    }
    samples = [
        sample("size_bucket", time, count * (time > 0), {"route": route, "le": le})
        for route, counts in histograms.items()
        for le, count in counts.items()
        for time in (0, 270)
    ]
    result = metrics.histogram_quantiles(spark, tables.put("metric_samples", samples))
    assert_same_rows(
        rows(result, "metric", "route", "total", "p50", "p95", "p99"),
        [
            ("size", "not cumulative", 100, 50 / 60, 3.75, 3.95),
            ("size", "plain", 100, 1 + 10 / 56, 1 + 55 / 56, 2.0),
        ],
    )


def test_selectors_match_whole_labels_and_may_overlap(spark, tables):
    samples = [
        sample("load", 0, 1.0, {"host": host})
        for host in ("db1", "db12", "my-db1", "DB1")
    ]
    selectors = {
        "one": Selector("load", equal={"host": "db1"}),
        "short": Selector("load", matching={"host": r"db\d|x"}),
    }
    result = metrics.instant_values(
        spark, tables.put("metric_samples", samples), selectors=selectors
    )
    assert rows(result.groupBy("selector", "labels").count()) == [
        ("one", "host=db1", 10),
        ("short", "host=db1", 10),
    ]


def test_an_alert_that_clears_one_tick_early_never_fires(spark, tables, output_dir):
    levels = [9] * 4 + [0] + [9] * 5 + [0]
    folder = tables.put(
        "metric_samples",
        [sample(names.CONCURRENT_REQUESTS, 30 * n, v) for n, v in enumerate(levels)],
    )
    rules = [Rule("busy", "concurrency", ">", 5, hold_minutes=2, severity="page")]
    for _ in range(2):
        episodes = alerts.alert_evaluation(spark, folder, output_dir, rules=rules)
        assert rows(episodes) == [
            (1, "busy", "", at(150), "live", "page", at(270), at(270))
        ]


def test_rules_are_checked(spark, tables):
    with pytest.raises(ValueError, match="unknown signal"):
        Rule("typo", "eror_share", ">", 1)
    with pytest.raises(ValueError, match="same name"):
        alerts.alert_evaluation(spark, tables.path, rules=ALERT_RULES[:1] * 2)


def test_a_long_alert_is_announced_every_twelve_hours(spark, tables):
    samples = [sample(names.UP, time, 0.0) for time in range(0, 13 * 3600, 120)]
    samples += [
        sample(names.UP, time, 0.0, instance_id=2)
        for time in range(11 * 3600, 25 * 3600, 120)
    ]
    assert assert_matches_sql(
        spark, tables.put("metric_samples", samples), "alert_notifications"
    ) == [
        (
            "live",
            "service_down",
            at(70, hours=12 * repeat),
            "critical-alerts",
            repeat,
            firing,
        )
        for repeat, firing in enumerate([1, 2, 1])
    ]


def test_outages_count_silence_and_know_whether_they_ended(spark, tables):
    scrapes = {
        1: [(0, 1), (30, 0), (3 * 86_400, 1)],
        2: [(0, 1), (30, 0), (60, 0), (90, 0), (100, 1)],
        3: [(0, 1), (30, 0), (60, 0), (90, 1)],
        4: [(1, 0), (2, 0)],
    }
    samples = [
        sample(names.UP, time, up, instance_id=key)
        for key, points in scrapes.items()
        for time, up in points
    ]
    folder = tables.put("metric_samples", samples)
    assert assert_matches_sql(spark, folder, "service_outages") == [
        (1, at(30), at(-30, days=3), 1, 3 * 2880 - 2, True),
        (2, at(30), at(90), 3, 0, False),
    ]
    assert [
        row[1].month for row in assert_matches_sql(spark, folder, "error_budget")
    ] == [3, 4]


def test_dashboard_can_be_narrowed_to_routes(spark, dirty_dir, output_dir):
    everything = set(
        rows(
            dashboard.dashboard_panels(spark, dirty_dir, output_dir), "panel", "legend"
        )
    )
    narrowed = set(
        rows(
            dashboard.dashboard_panels(spark, dirty_dir, output_dir, routes=["/b"]),
            "panel",
            "legend",
        )
    )
    assert (
        narrowed == {line for line in everything if "/a" not in line[1]}
        and ("failures", "error /b") in narrowed
    )
    assert spark.read.parquet(f"{output_dir}/dashboard/panel=total_rate").count() > 0


def test_scrapes_are_parsed_relabelled_and_loaded_once(spark, tables, output_dir):
    # The bodies, also the broken ones, are made up for this test.
    good = "\n".join(
        [
            "# TYPE api_hits_total counter",
            r'api_hits_total{z="a \"b\", c=d}",team="other",a="dir\\name\nnext"} 1.5e+3',
            "",
            "python_info 1",
            "offset{} -Inf",
            f'note{{text="{"é" * 30_000}"}} NaN',
        ]
    )
    answers = [
        (200, good),
        (200, good + "\nqueue many"),
        (200, 'cut{le="0.5'),
        (200, None),
        (502, "up 1"),
        (None, None),
        (200, ""),
    ]
    scrapes = [
        {
            "scrape_id": n,
            "instance_id": 1,
            "service": "live",
            "scraped_at": at(n),
            "http_status": code,
            "duration_ms": 1.0,
            "body": body,
        }
        for n, (code, body) in enumerate(answers)
    ]
    metrics.scrape_ingest(spark, tables.put("scrapes", scrapes[:3]), output_dir)
    loaded = assert_matches_sql(
        spark, tables.put("scrapes", scrapes * 2), "scrape_ingest", output_dir
    )
    assert [row[-1] for row in loaded if row[1] == 0] == [1, 0, 0, 0, 0, 0, 1]
    assert [(row[1], *row[4:]) for row in loaded[1:3]] == [
        (
            2,
            "api_hits_total",
            'a=dir\\name\nnext,team=ml-platform,z=a "b", c=d}',
            1500.0,
        ),
        (5, "offset", "", -math.inf),
    ]
    assert rows(
        spark.read.parquet(f"{output_dir}/bad_scrapes"), "scrape_id", "reason"
    ) == [
        (1, "unreadable_line"),
        (2, "unreadable_line"),
        (3, "no_body"),
        (4, "http_error"),
        (5, "no_answer"),
    ]
    assert [
        row[2:8] for row in assert_matches_sql(spark, tables.path, "scrape_health")
    ] == [(7, 2, 1, 1, 1, 2)]
    repeated_key = metrics.scrape_ingest(
        spark, tables.put("scrapes", [{**scrapes[0], "body": 'x{a="1",a="2"} 3'}])
    )
    assert rows(repeated_key, "name", "labels") == [("up", ""), ("x", "a=2")]


def test_the_containers_of_one_instance_are_spread_while_its_routes_add_up(
    spark, tables
):
    gains = [
        (names.RATE_LIMIT_HITS_TOTAL, {"container": f"caller-{number}"}, 600.0)
        for number in range(200)
    ]
    gains += [(names.REQUESTS_TOTAL, {"route": "/a", "status": "error"}, 1.0)]
    gains += [(names.REQUESTS_TOTAL, {"route": "/b", "status": "success"}, 3.0)]
    points = [
        sample(name, 30 * step, gain * step, labels)
        for name, labels, gain in gains
        for step in (1, 2)
    ]
    samples = read_table(spark, tables.put("metric_samples", points), "metric_samples")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        measured = compute_signals(samples, ["rate_limit_rate", "instance_error_share"])
        placed = measured.withColumns(
            {"task": spark_partition_id(), "ts": tick_to_timestamp("tick")}
        )
        found = [row for row in placed.collect() if row.ts == at(60)]
    callers = [row for row in found if row.subject.startswith("caller")]
    assert {row.rate_limit_rate for row in callers} == {2.0} and len(
        {row.subject for row in callers}
    ) == 200
    assert len({row.task for row in callers}) > 4
    assert {
        row.instance_error_share for row in found if row.subject in ("/a", "/b")
    } == {0.25}


@pytest.fixture
def slow_fleet(spark, tables, monkeypatch):
    """1,000 instances with slow requests, met in one task that fails if NumPy gets all their series at once."""

    def limited(routine):
        def checked(lists, *arguments):
            if len(lists) > 600:
                raise MemoryError(f"{routine.__name__} got {len(lists)} series at once")
            return routine(lists, *arguments)

        return checked

    for name in ("window_tracks", "quantile_tracks"):
        monkeypatch.setattr(
            metric_windows, name, limited(getattr(metric_windows, name))
        )
    found = [
        sample(
            names.DURATION_BUCKETS,
            time,
            time * rate,
            {"route": "/a", "le": bound},
            instance_id,
        )
        for instance_id in range(1000)
        for bound, rate in (("5", 0), ("10", 1), ("+Inf", 1))
        for time in range(60, 601, 60)
    ]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield tables.put("metric_samples", found)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_notifications_measure_many_series_a_few_at_a_time(spark, slow_fleet):
    result = alerts.alert_notifications(spark, slow_fleet)
    assert rows(result, "rule", "notify_at", "alerts") == [
        ("high_latency", at(430), 1000)
    ]


def test_the_rule_review_measures_many_series_a_few_at_a_time(spark, slow_fleet):
    result = alerts.alert_review(spark, slow_fleet)
    assert rows(result, "rule", "instances", "fired", "firing_minutes") == [
        ("high_latency", 1000, 1000, 7000.0)
    ]


@pytest.fixture
def batch_setting(spark):
    """The name of the limit on the bytes of an Arrow batch, which is left to Spark before and after the test."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(name)
    yield name
    spark.conf.unset(name)


@pytest.mark.parametrize("routine", ["window_tracks", "quantile_tracks"])
def test_series_reach_python_a_few_megabytes_at_a_time(
    spark, tmp_path, monkeypatch, batch_setting, routine
):
    measure = getattr(metric_windows, routine)

    def checked(lists, *arguments):
        # A slice shares the buffers of its whole batch.
        if lists.get_total_buffer_size() > 5 * MEGABYTE:
            raise MemoryError(
                f"{routine} got a batch of {lists.get_total_buffer_size()} bytes"
            )
        return measure(lists, *arguments)

    monkeypatch.setattr(metric_windows, routine, checked)
    spark.range(3000 * 55).selectExpr(
        "id DIV 55 AS instance_id",
        "id % 55 AS minute",
        "explode(array('5', '10', '+Inf')) AS le",
    ).selectExpr(
        "instance_id",
        "'live' AS service",
        f"'{names.DURATION_BUCKETS}' AS name",
        "map('route', '/a', 'le', le) AS labels",
        "timestampadd(MINUTE, minute, TIMESTAMP_NTZ '2025-03-31 00:00:00') AS ts",
        "double(if(le = '5', 0, minute)) AS value",
    ).write.parquet(
        str(tmp_path / "metric_samples.parquet")
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1"}
    ):
        found = rows(
            alerts.alert_review(spark, str(tmp_path)),
            "rule",
            "instances",
            "fired",
            "firing_minutes",
        )
    assert found == [("high_latency", 3000, 3000, 3000 * 52.0)]


def test_a_batch_size_that_the_session_chose_is_kept(spark, tables, batch_setting):
    spark.conf.set(batch_setting, "32m")
    metrics.histogram_quantiles(spark, tables.path)
    assert spark.conf.get(batch_setting) == "32m"
