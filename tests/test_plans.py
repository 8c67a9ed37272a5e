"""Test the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from wickwatch.catalog import discover_jobs


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        discover_jobs()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in discover_jobs().items()
        if "output_dir" not in job.__annotations__
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(plan_of, name):
    """Jobs that write output get the same check in their own tests, via the `scalable_writes` fixture."""
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython",
        plan_of(name),
    )


@pytest.mark.parametrize(
    "name", ["forecast_baselines", "slowest_requests", "top_rate_limited"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["request_input_summary", "resolved_parameters", "error_patterns", "log_search"],
)
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        ("request_rates", "In(path", "latency_ms"),
        ("gauge_windows", "EqualTo(name", "service"),
        ("forecast_ar1", "GreaterThan(low", "received_at"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, name, pushed, unread):
    plan = plan_of(name)
    assert pushed in re.search("PushedFilters: .*", plan).group()
    assert unread not in re.search("ReadSchema: .*", plan).group()
