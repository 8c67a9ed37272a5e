"""Input table schemas and readers. Each table is stored as Parquet at `<input folder>/<name>.parquet`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from wickwatch.operators.sizing import repartition_if_small
from wickwatch.sources.files import join_path

# In tables whose rows can be redelivered, the first column is the deduplication key.
SCHEMAS = {
    "forecast_requests": "request_no bigint, service string, sent_at timestamp_ntz, route string, body string",
    "candles": """
        feed_seq bigint, series_id string, ts timestamp_ntz, open double, high double, low double,
        close double, volume double, amount double, received_at timestamp_ntz""",
    "trade_ticks": """
        tick_id bigint, series_id string, ts timestamp_ntz, price double, quantity double,
        received_at timestamp_ntz""",
    "api_calls": """
        call_id bigint, request_id string, instance_id bigint, service string, started_at timestamp_ntz,
        received_at timestamp_ntz, client_host string, container string, device_header string, method string,
        path string, status_code int, latency_ms double, model_inference_ms double, queue_time_ms double,
        input_rows int, pred_len int, sample_count int, series_count int, request_size_bytes bigint""",
    "service_logs": "line_id bigint, instance_id bigint, service string, received_at timestamp_ntz, line string",
    "scrapes": """
        scrape_id bigint, instance_id bigint, service string, scraped_at timestamp_ntz, http_status int,
        duration_ms double, body string""",
    "metric_samples": """
        instance_id bigint, service string, name string, labels map<string,string>, ts timestamp_ntz,
        value double""",
    "health_reports": """
        report_id bigint, instance_id bigint, service string, ts timestamp_ntz, uptime_seconds double,
        model_loaded boolean, cpu_percent double,
        memory struct<process_bytes:bigint,total_bytes:bigint,available_bytes:bigint>,
        disk struct<total_bytes:bigint,free_bytes:bigint>""",
    "bench_runs": """
        run_id bigint, suite_id bigint, started_at timestamp_ntz, device string, call_mode string,
        input_length int, pred_length int, sample_count int, model_load_time double, elapsed_time double,
        status string, error string""",
    "instances": """
        instance_id bigint, service string, release_id bigint, variant string, device string,
        model_version string, started_at timestamp_ntz, stopped_at timestamp_ntz""",
    "services": """
        service string, security_enabled boolean, container_whitelist string, rate_limit_enabled boolean,
        rate_limit_per_minute int, max_request_size_mb int, inference_timeout_s int""",
    "dns_records": "ip string, hostname string",
}


def table_path(input_dir: str, name: str) -> str:
    """Return the file or folder path of an input table."""
    return join_path(input_dir, f"{name}.parquet")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a raw input table, including duplicates."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))


def read_distinct(
    spark: SparkSession, input_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a table's id and the given columns, deduplicating redelivered rows.

    Duplicates are identical in every column, so `distinct` is sufficient. It partially aggregates before the
    shuffle and, unlike `dropDuplicates` on the id, allows downstream filters to be pushed down to the scan.
    """
    df = read_table(spark, input_dir, name)
    return df.select(df.columns[0], *columns).distinct()


def read_documents(
    spark: SparkSession, input_dir: str, name: str, condition: Column | None = None
) -> DataFrame:
    """Read a raw text table, filtered by the optional `condition`, deduplicated and partitioned for parallel parsing.

    Deduplicating on the id alone avoids hashing the text.
    """
    df = read_table(spark, input_dir, name)
    key = df.columns[0]
    return repartition_if_small(
        df if condition is None else df.filter(condition), key
    ).dropDuplicates([key])


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as fitted model parameters."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows))).coalesce(1)
