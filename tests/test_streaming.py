"""Tests for streaming jobs with restarts, duplicates across micro-batches and late data."""

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    assert_matches_sql,
    at,
    make_call,
    candle,
    item,
    make_log_line,
    overrides,
    request,
    rows,
    sample,
)
from wickwatch.catalog import discover_jobs
from wickwatch.functions.metrics import UP
from wickwatch.plans.candles import ticks_to_candles
from wickwatch.plans.predictions import predict_batch, predict_single
from wickwatch.sources.sinks import OutputFolder
from wickwatch.sources.tables import read_table
from wickwatch.streaming import market, monitoring, requests, traffic
from wickwatch.streaming.replay import read_stream

# Each stream's source table and the column used to split it into two halves. For order-independent streams,
# the column does not always follow arrival order, so that the second half contains late rows.
INCREMENTAL_SOURCES = {
    "stream_candles": ("trade_ticks", "series_id"),
    "stream_candle_validation": ("candles", "feed_seq"),
    "stream_forecast_refresh": ("candles", "received_at"),
    "stream_counter_increase": ("metric_samples", "ts"),
    "stream_alert_state": ("metric_samples", "ts"),
    "stream_predict_requests": ("forecast_requests", "request_no"),
    "stream_request_coalescing": ("forecast_requests", "sent_at"),
    "stream_request_rates": ("api_calls", "instance_id"),
    "stream_rate_limit": ("api_calls", "received_at"),
    "stream_request_traces": ("service_logs", "line"),
}


@pytest.mark.parametrize("name", INCREMENTAL_SOURCES)
def test_interrupted_replay_resumes_with_new_rows_without_loss_or_duplicates(
    spark, data_root, tmp_path, monkeypatch, name
):
    original_foreach_batch = DataStreamWriter.foreachBatch

    def fail_after_second_batch(writer, handler):
        def failing_handler(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped by the test")

        return original_foreach_batch(writer, failing_handler)

    input_dir, output_dir, (table, column) = (
        tmp_path / "input",
        str(tmp_path / "output"),
        INCREMENTAL_SOURCES[name],
    )
    shutil.copytree(data_root / "sf0.001", input_dir, copy_function=shutil.copyfile)
    source = pq.read_table(input_dir / f"{table}.parquet").sort_by(column)
    pq.write_table(
        source.filter(pc.field(column) <= source[column][len(source) // 2]),
        input_dir / f"{table}.parquet",
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", fail_after_second_batch)
        discover_jobs()[name](spark, str(input_dir), output_dir, loads=3)
    pq.write_table(source, input_dir / f"{table}.parquet")
    assert assert_matches_sql(spark, str(input_dir), name, output_dir, loads=1)


def test_multi_file_table_is_streamed_without_copying(
    spark, data_root, tmp_path, output_dir
):
    trades = pq.read_table(data_root / "sf0.001/trade_ticks.parquet")
    table_dir = tmp_path / "trade_ticks.parquet"
    table_dir.mkdir()
    for parts in ([0, 1, 2], [3]):
        for part in parts:
            pq.write_table(
                trades.take(list(range(part, len(trades), 4))),
                table_dir / f"{part}.parquet",
            )
        result = market.stream_candles(spark, str(tmp_path), output_dir)
    columns = ("series_id", "ts", "open", "close", "trades")
    assert rows(result, *columns) == rows(
        ticks_to_candles(spark, str(tmp_path)), *columns
    )
    assert Path(output_dir, "_checkpoints/live_candles/commits/3").exists()
    assert not list(Path(output_dir, "_replay").rglob("*.parquet"))


def test_ordered_replay_rejects_new_rows_below_high_water_mark(
    spark, tables, output_dir
):
    for _ in range(2):
        result = market.stream_candle_validation(
            spark, tables.put("candles", [candle(2, at(60))]), output_dir
        )
        assert rows(result, "feed_seq", "verdict") == [(2, "ok")]
    with pytest.raises(ValueError, match="feed_seq up to 2"):
        market.stream_candle_validation(
            spark,
            tables.put("candles", [candle(1, at()), candle(2, at(60))]),
            output_dir,
        )


def test_large_replay_scales_state_partitions_and_uses_rocksdb(
    spark, data_root, output_dir, monkeypatch
):
    input_dir = data_root / "sf0.001"
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    monkeypatch.setattr("wickwatch.streaming.replay._HEAP_STATE_INPUT_BYTES", 0)
    monkeypatch.setattr(
        "wickwatch.streaming.replay.STATE_PARTITION_BYTES",
        (input_dir / "trade_ticks.parquet").stat().st_size,
    )
    assert assert_matches_sql(
        session, str(input_dir), "stream_candles", output_dir, loads=2
    )
    offset_log = Path(output_dir, "_checkpoints/live_candles/offsets/0").read_text()
    assert (
        "RocksDB" in offset_log and '"spark.sql.shuffle.partitions":"5"' in offset_log
    )
    assert (
        session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )


def test_streaming_predictions_match_batch_jobs(spark, sample_dir):
    served_df = requests.stream_model_serving(spark, sample_dir)
    single_df = predict_single(spark, sample_dir)
    batch_df = predict_batch(spark, sample_dir)
    expected_df = batch_df.unionByName(single_df.selectExpr("*", "0 AS item_pos"))
    assert served_df.dtypes == expected_df.dtypes and rows(served_df) == rows(
        expected_df
    )


def test_serving_passes_parameters_and_fails_whole_request_on_model_error(
    deliver, stored
):
    class Picky:
        def predict(self, context, times, horizon, parameters):
            if len(context) == 1:
                raise ValueError(
                    f"no {parameters['sample_count']:.0f} paths from one candle"
                )
            return context[[-1] * len(horizon)]

    params = overrides(sample_count=10**9)
    records = [
        request(1, item(steps=1)),
        request(2, [item(overrides=params), item([1.0], overrides=params)]),
        request(3, "{"),
    ]
    deliver(requests.serve_model, "forecast_requests", records * 2, load_model=Picky)
    assert stored("served_candles", "request_no", "model_version") == [(1, "Picky")]
    assert stored(
        "unserved_requests", "request_no", "outcome", "status_code", "error", "body"
    ) == [
        (
            2,
            "model_failed",
            500,
            "ValueError: no 1000000000 paths from one candle",
            records[1]["body"],
        ),
        (3, "malformed", 422, None, "{"),
    ]


@pytest.fixture
def deliver(spark, tables, tmp_path, output_dir):
    """Provide a helper that (re)starts a job, processes one micro-batch and returns the state store row count."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def run_micro_batch(job, table, records, **options):
        batch_file = Path(tables.put(table, records), f"{table}.parquet")
        (source_dir / f"{len(list(source_dir.iterdir()))}.parquet").write_bytes(
            batch_file.read_bytes()
        )
        writer = job(
            read_stream(spark, str(source_dir), table),
            OutputFolder(spark, output_dir),
            **options,
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    return run_micro_batch


@pytest.fixture
def stored(spark, output_dir):
    return lambda table, *columns: rows(
        spark.read.parquet(f"{output_dir}/{table}"), *columns
    )


def make_trade(tick_id, seconds, price):
    return {
        "tick_id": tick_id,
        "series_id": "A",
        "ts": at(seconds),
        "price": price,
        "quantity": 1.0,
        "received_at": at(),
    }


def test_candles_are_updated_after_each_batch(deliver, stored):
    deliver(
        market.maintain_candles,
        "trade_ticks",
        [make_trade(1, 30, 5.0), make_trade(2, 90_000, 6.0)],
    )
    assert stored("live_candles", "ts", "open", "trades") == [
        (at(), 5.0, 1),
        (at(90_000), 6.0, 1),
    ]
    deliver(
        market.maintain_candles,
        "trade_ticks",
        [make_trade(1, 30, 5.0), make_trade(3, 10, 4.0)],
    )
    assert stored("live_candles", "ts", "open", "trades") == [
        (at(), 4.0, 2),
        (at(90_000), 6.0, 1),
    ]


def test_requests_are_deduplicated_across_batches(deliver, stored):
    records = [request(1, item(steps=1)), request(2, [])]
    deliver(requests.serve_requests, "forecast_requests", records)
    deliver(
        requests.serve_requests,
        "forecast_requests",
        [*records, request(0, item(steps=1))],
    )
    assert stored("served_forecasts", "request_no", "close") == [(0, 103.0), (1, 103.0)]
    assert stored("refused_requests", "request_no", "outcome") == [(2, "empty_batch")]


def test_coalescing_state_expires_after_ten_minutes(deliver, stored):
    first_request = request(1, item(), sent_at=at(0))
    deliver(
        requests.coalesce_requests,
        "forecast_requests",
        [first_request, request(2, item([1.0]), sent_at=at(0))],
    )
    repeats = [
        request(request_no, item(), sent_at=at(time))
        for request_no, time in ((3, 0), (4, 599), (5, 600))
    ]
    deliver(requests.coalesce_requests, "forecast_requests", [first_request, *repeats])
    assert stored("forecast_work", "request_no") == [(1,), (2,), (5,)]
    assert stored("_state/recent_inputs/odd", "request_no") == [(5,)]


def test_feed_validation_retains_state_for_idle_series_and_processed_rows(
    deliver, stored
):
    deliver(
        market.validate_feed,
        "candles",
        [candle(1, at(60)), candle(2, at(120), low=500.0)],
    )
    deliver(
        market.validate_feed,
        "candles",
        [candle(2, at(120), low=500.0), candle(3, at(), series_id="B")],
    )
    deliver(market.validate_feed, "candles", [])
    deliver(
        market.validate_feed,
        "candles",
        [candle(1, at(60)), candle(4, at(60)), candle(5, at(120))],
    )
    assert stored("clean_candles", "feed_seq", "last_ts") == [
        (1, None),
        (3, None),
        (5, at(60)),
    ]
    assert stored("refused_candles", "feed_seq", "verdict") == [
        (2, "low_too_high"),
        (4, "not_ascending"),
    ]


def test_stale_correction_does_not_overwrite_newer_one(deliver, stored):
    deliver(
        market.maintain_forecasts,
        "candles",
        [candle(9, at(60), 12.0), candle(2, at(), 7.0, "B")],
    )
    deliver(
        market.maintain_forecasts,
        "candles",
        [candle(3, at(60), 50.0), candle(1, at(), 10.0)],
    )
    first_steps = [
        row[1:]
        for row in stored("live_forecasts", "step", "series_id", "close")
        if row[0] == 1
    ]
    assert first_steps == [("A", 14.0), ("B", 7.0)]


def test_traces_match_when_closing_line_arrives_before_prediction_line(deliver, stored):
    closing_line = make_log_line(
        1, 6, "request completed", request_id="a", latency_ms=9.0
    )
    deliver(traffic.match_traces, "service_logs", [closing_line])
    prediction_line = make_log_line(
        2, 4, "single prediction completed", request_id="a", latency_ms=7.5
    )
    deliver(traffic.match_traces, "service_logs", [closing_line, prediction_line])
    assert stored(
        "trace_pairs", "prediction_line_id", "closing_line_id", "overhead_ms"
    ) == [(2, 1, 1.5)]


def test_other_instances_advance_event_time_for_idle_instance(deliver, stored):
    deliver(
        monitoring.track_alerts,
        "metric_samples",
        [sample(UP, 0, 0.0), sample(UP, 30, 0.0, instance_id=2)],
    )
    assert stored("alert_changes", "instance_id", "ts", "state") == [
        (1, at(), "pending")
    ]
    later_samples = [
        sample(UP, 30, 1.0, instance_id=2),
        sample(UP, 900, 1.0, instance_id=2),
    ]
    deliver(monitoring.track_alerts, "metric_samples", later_samples)
    expected_changes = [
        (1, at(), "pending"),
        (1, at(60), "firing"),
        (1, at(300), "resolved"),
    ]
    assert stored("alert_changes", "instance_id", "ts", "state") == expected_changes


LATENESS_CASES = {
    "candles": (
        market.maintain_candles,
        "trade_ticks",
        lambda n, time: [make_trade(n, time, 1.0)],
    ),
    "requests": (
        requests.serve_requests,
        "forecast_requests",
        lambda n, time: [request(n, item(), sent_at=at(time))],
    ),
    "rates": (
        traffic.maintain_rates,
        "api_calls",
        lambda n, time: [make_call(n, time)],
    ),
    "limits": (
        traffic.watch_rate_limits,
        "api_calls",
        lambda n, time: [make_call(n, time)],
    ),
    "traces": (
        traffic.match_traces,
        "service_logs",
        lambda n, time: [
            make_log_line(2 * n, time, "single prediction completed", request_id="a"),
            make_log_line(2 * n + 1, time, "request completed", request_id="a"),
        ],
    ),
}


@pytest.mark.parametrize("case", LATENESS_CASES)
def test_max_lateness_bounds_state_size(spark, tables, deliver, case):
    job, table, make_records = LATENESS_CASES[case]
    options = (
        {"services": read_table(spark, tables.path, "services")}
        if case == "limits"
        else {}
    )
    sizes = [
        deliver(
            job,
            table,
            make_records(day, day * 86_400),
            max_lateness="1 hour",
            **options,
        )
        for day in (0, 1)
    ]
    assert sizes[0] == sizes[1] > 0
