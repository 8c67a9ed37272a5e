"""Tests for raw text file ingestion. The request bodies, log lines and scrapes are synthetic."""

import gzip
import json
import os
from datetime import UTC

import pytest

from tests.support import at, item, make_log_line, rows
from wickwatch.plans.logs import log_ingest
from wickwatch.plans.metrics import scrape_ingest
from wickwatch.plans.requests import request_quarantine
from wickwatch.sources.text_files import import_text_files


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes source files, imports them and returns the input directory."""

    def write_and_import(table, contents):
        for name, text in contents.items():
            path = tmp_path / "source" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(
                gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
            )
            os.utime(path, (0, at().replace(tzinfo=UTC).timestamp()))
        import_text_files(
            spark, str(tmp_path / "source"), table, str(tmp_path / "input")
        )
        return str(tmp_path / "input")

    return write_and_import


def test_identical_log_lines_are_preserved_and_files_are_imported_once(spark, deliver):
    line = make_log_line(0, 0, "行情")["line"]
    deliver(
        "service_logs",
        {"service=007/instance_id=1/app.log.1.gz": f"{line}\n{line}\nplain text\n"},
    )
    input_dir = deliver("service_logs", {"service=007/instance_id=2/app.log": line})
    assert rows(log_ingest(spark, input_dir), "instance_id", "message") == [
        (1, "行情"),
        (1, "行情"),
        (2, "行情"),
    ]
    assert set(
        rows(
            spark.read.parquet(f"{input_dir}/service_logs.parquet"),
            "service",
            "received_at",
        )
    ) == {("007", at())}


def test_request_route_is_derived_from_partition_directory(spark, deliver):
    bodies = f"{json.dumps(item())}\n{json.dumps({'items': []})}"
    input_dir = deliver(
        "forecast_requests",
        {
            f"service=live/kind={kind}/sent.jsonl": bodies
            for kind in ("single", "batch")
        },
    )
    outcomes = rows(request_quarantine(spark, input_dir), "outcome")
    assert outcomes == [("accepted",), ("empty_batch",), ("invalid",), ("malformed",)]


def test_whole_file_is_imported_as_one_scrape(spark, deliver):
    input_dir = deliver(
        "scrapes",
        {"service=live/instance_id=3/metrics.txt": 'load{core="0"} 2\nqueue 5\n'},
    )
    assert rows(
        scrape_ingest(spark, input_dir), "instance_id", "ts", "name", "value"
    ) == [
        (3, at(), "load", 2.0),
        (3, at(), "queue", 5.0),
        (3, at(), "up", 1.0),
    ]
