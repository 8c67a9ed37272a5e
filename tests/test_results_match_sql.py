"""Tests that jobs match their reference SQL queries, where available, and handle empty input tables."""

import pytest

from tests.support import assert_matches_sql, load_reference_queries
from wickwatch.catalog import discover_jobs

pytestmark = pytest.mark.usefixtures("scalable_writes")


@pytest.mark.parametrize("name", load_reference_queries())
def test_job_matches_reference_sql(spark, sample_dir, name):
    assert assert_matches_sql(spark, sample_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in discover_jobs().items()
        if "model_dir" not in job.__annotations__
    ],
)
def test_empty_input_returns_empty_result(spark, tables, name):
    assert discover_jobs()[name](spark, tables.path).collect() == []
