"""Helpers for building small input tables and comparing results."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickwatch.catalog import iter_job_modules, discover_jobs
from wickwatch.functions.candles import VALUE_COLUMNS
from wickwatch.plans.candles_sql import HISTORY
from wickwatch.settings import BATCH_ROUTE, SINGLE_ROUTE
from wickwatch.sources.tables import SCHEMAS

# Falls in the daylight saving time gap of the test session's time zone.
START = datetime(2025, 3, 30, 2, 0)


def at(seconds=0, **offsets):
    return START + timedelta(seconds=seconds, **offsets)


class TableWriter:
    def __init__(self, data_dir):
        Path(data_dir).mkdir()
        self.path = str(data_dir)
        for name in SCHEMAS:
            self.put(name, [])

    def put(self, name, records):
        """Overwrite a table. Columns missing from a record are written as null."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(list(records), schema), f"{self.path}/{name}.parquet"
        )
        return self.path


def rows(df, *columns):
    """Collect the DataFrame's rows as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def load_reference_queries():
    """Map each job name to the DuckDB reference query named after it in a `_sql` module, if there is one."""
    queries = {
        name: query
        for module in iter_job_modules(sql=True)
        for name, query in vars(module).items()
    }
    return {
        name: queries[name.upper()]
        for name in discover_jobs()
        if name.upper() in queries
    }


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def fetch_sorted_sql_rows(data_dir, query):
    return sorted(
        zip(*(column.to_pylist() for column in run_sql(data_dir, query).columns)),
        key=_sort_key,
    )


def load_candle_histories(data_dir):
    """Map each series ID to a list of its candles, ordered by timestamp."""
    histories = {}
    for bar in run_sql(
        data_dir, f"WITH {HISTORY} SELECT * EXCLUDE (i, n) FROM history ORDER BY ts"
    ).to_pylist():
        histories.setdefault(bar.pop("series_id"), []).append(bar)
    return histories


def assert_valid_candles(df):
    for open_price, high, low, close, volume, amount in rows(df, *VALUE_COLUMNS):
        assert (
            0 < low <= min(open_price, close)
            and max(open_price, close) <= high < math.inf
        )
        assert 0 <= volume < math.inf and 0 <= amount < math.inf


def assert_same_rows(actual, expected):
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(spark, data_dir, job_name, *args, **options):
    """Run a job, assert that its result matches its reference SQL query, and return the rows."""
    result = discover_jobs()[job_name](spark, data_dir, *args, **options)
    expected = run_sql(data_dir, load_reference_queries()[job_name])
    assert result.columns == expected.column_names
    actual = rows(result)
    assert_same_rows(
        actual,
        sorted(
            zip(*(column.to_pylist() for column in expected.columns)), key=_sort_key
        ),
    )
    return actual


def _sort_key(row):
    """Build a sort key that compares exact values first, so rounding differences cannot reorder rows."""
    exact_values = [
        (
            (value is not None, value)
            if not isinstance(value, (float, list, dict))
            else (False, None)
        )
        for value in row
    ]
    return exact_values, repr(row)


def _is_close(got, wanted):
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and _is_close(
            list(got.values()), list(wanted.values())
        )
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def make_bar(price=100.0, **fields):
    return {
        "open": price,
        "high": price * 1.01,
        "low": price * 0.99,
        "close": price,
        "volume": 10.0,
        **fields,
    }


def candle(feed_seq, ts, price=100.0, series_id="A", **fields):
    return {
        "feed_seq": feed_seq,
        "series_id": series_id,
        "ts": ts,
        "received_at": at(feed_seq),
        **make_bar(price),
        **fields,
    }


def item(prices=(100.0, 101.0, 102.0), steps=2, **fields):
    timestamps = [
        at(minutes=minute).isoformat() for minute in range(len(prices) + steps)
    ]
    return {
        "series_id": "A",
        "candles": [make_bar(price) for price in prices],
        "timestamps": timestamps[: len(prices)],
        "prediction_timestamps": timestamps[len(prices) :],
        **fields,
    }


def overrides(**fields):
    return {
        "pred_len": 120,
        "temperature": 1.0,
        "top_k": 0,
        "top_p": 0.9,
        "sample_count": 1,
        **fields,
    }


def request(request_no, body, **fields):
    """Build a batch request from a list of items, or a single request from one item or unmodified raw text."""
    is_batch = isinstance(body, list)
    payload = (
        json.dumps({"items": body} if is_batch else body)
        if isinstance(body, (list, dict))
        else body
    )
    route = BATCH_ROUTE if is_batch else SINGLE_ROUTE
    return {
        "request_no": request_no,
        "service": "live",
        "sent_at": at(request_no),
        "route": route,
        "body": payload,
        **fields,
    }


def make_call(call_id, seconds=0, **fields):
    return {
        "call_id": call_id,
        "instance_id": 1,
        "service": "live",
        "started_at": at(seconds),
        "received_at": at(seconds + 1),
        "method": "POST",
        "path": SINGLE_ROUTE,
        "status_code": 200,
        "latency_ms": 100.0,
        **fields,
    }


def make_instance(instance_id, **fields):
    defaults = {
        "service": "live",
        "release_id": 1,
        "variant": "stable",
        "device": "cpu",
        "started_at": at(),
    }
    return {"instance_id": instance_id, **defaults, **fields}


def sample(name, seconds, value, labels=(), instance_id=1):
    return {
        "instance_id": instance_id,
        "service": "live",
        "name": name,
        "labels": list(dict(labels).items()),
        "ts": at(seconds),
        "value": value,
    }


def make_log_line(line_id, seconds, message, instance_id=1, **keys):
    timestamp = at(seconds).isoformat(" ", "milliseconds").replace(".", ",")
    return make_raw_log_line(
        line_id,
        json.dumps(
            {"timestamp": timestamp, "level": "INFO", "message": message, **keys}
        ),
        instance_id,
    )


def make_raw_log_line(line_id, line, instance_id=1):
    return {
        "line_id": line_id,
        "instance_id": instance_id,
        "service": "live",
        "received_at": at(line_id),
        "line": line,
    }
