"""Tests for table storage under repeated, out-of-order and interrupted loads."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import at, candle, rows
from wickwatch.plans.candles import candle_store_upsert, load_candles
from wickwatch.plans.forecasts import forecast_table_refresh
from wickwatch.settings import ForecastSettings
from wickwatch.sources import files
from wickwatch.sources.loads import split_loads
from wickwatch.sources.sinks import OutputFolder, ParquetTable, materialise
from wickwatch.sources.tables import read_table

FEED = [
    candle(1, at(), 1.0),
    candle(2, at(60), 2.0),
    candle(3, at(days=1), 3.0),
    candle(4, at(), 4.0, volume=None),
    candle(5, at(60), -5.0),
    candle(6, at(120), 6.0),
]
EXPECTED_STORED_ROWS = [(at(), 4), (at(60), 2), (at(120), 6), (at(days=1), 3)]


@pytest.fixture
def feed(spark, tables):
    return read_table(spark, tables.put("candles", FEED), "candles")


def test_loads_are_idempotent_and_order_independent(spark, feed, output_dir):
    for feed_seqs in ("4, 5", "1, 2, 3", "6", "1, 2, 3"):
        stored_df = load_candles(
            feed.filter(f"feed_seq IN ({feed_seqs})"), OutputFolder(spark, output_dir)
        )
    assert rows(stored_df, "ts", "feed_seq") == EXPECTED_STORED_ROWS


def test_load_overwrites_only_affected_partitions(spark, feed, output_dir):
    output = OutputFolder(spark, output_dir)
    load_candles(feed.filter("feed_seq <= 3"), output)
    unaffected_partition = Path(output_dir, "candle_store", "date=2025-03-31")
    files_before = sorted(unaffected_partition.iterdir())
    load_candles(feed.filter("feed_seq > 3"), output)
    assert sorted(unaffected_partition.iterdir()) == files_before


def test_interrupted_partition_overwrite_loses_no_data(
    spark, feed, output_dir, monkeypatch
):
    def delete_partition_and_fail(table, _):
        shutil.rmtree(f"{table.path}/date=2025-03-30")
        raise InterruptedError

    output = OutputFolder(spark, output_dir)
    load_candles(feed.filter("feed_seq <= 3"), output)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "overwrite_partitions", delete_partition_and_fail)
        load_candles(feed.filter("feed_seq > 3"), output)
    assert (
        rows(load_candles(feed.filter("feed_seq > 3"), output), "ts", "feed_seq")
        == EXPECTED_STORED_ROWS
    )


def test_refresh_overwrites_only_old_and_new_partitions_of_updated_series(
    spark, tables, output_dir, monkeypatch
):
    def refresh(*candles):
        settings = ForecastSettings(method="last", pred_len=1)
        return forecast_table_refresh(
            spark, tables.put("candles", candles), output_dir, settings=settings
        )

    def fail_overwrite(*_):
        raise InterruptedError

    refresh(
        *(
            candle(n, at(days=day), series_id=key)
            for n, (key, day) in enumerate(zip("ABCD", (0, 1, 1, 2)))
        )
    )
    unaffected_partition = Path(output_dir, "series_forecasts", "date=2025-04-01")
    files_before = sorted(unaffected_partition.iterdir())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "overwrite_partitions", fail_overwrite)
        refresh(candle(5, at(days=3), series_id="A"))
    stored_df = refresh(candle(6, at(days=3), series_id="B"))
    assert rows(stored_df, "series_id", "origin_ts") == [
        (key, at(days=day)) for key, day in zip("ABCD", (3, 3, 1, 2))
    ]
    assert sorted(unaffected_partition.iterdir()) == files_before
    assert spark.read.parquet(f"{output_dir}/series_forecasts.staged").count() == 0


def test_temporary_tables_are_deleted_on_scope_exit(spark):
    with files.scratch_scope(spark):
        temp_files = materialise(spark.range(3)).inputFiles()
    assert temp_files and not any(files.exists(spark, path) for path in temp_files)


def test_upsert_quarantines_invalid_rows_once_and_preserves_unrelated_files(
    spark, tables, output_dir
):
    Path(output_dir).mkdir()
    Path(output_dir, "notes.txt").write_text("mine")
    input_dir = tables.put("candles", FEED * 2)
    for loads in (1, 4):
        assert (
            rows(
                candle_store_upsert(spark, input_dir, output_dir, loads=loads),
                "ts",
                "feed_seq",
            )
            == EXPECTED_STORED_ROWS
        )
    assert rows(
        spark.read.parquet(f"{output_dir}/candle_quarantine"), "feed_seq", "rule"
    ) == [(5, "bad_price")]
    assert Path(output_dir, "notes.txt").read_text() == "mine"


def test_loads_cover_every_row_once_and_in_order(feed):
    loads = [
        rows(feed.filter(condition), "feed_seq")
        for condition in split_loads(feed, "received_at", 3)
    ]
    assert loads == [[(1,), (2,)], [(3,), (4,)], [(5,), (6,)]]


def test_materialise_truncates_lineage_using_shared_folder(spark):
    materialised_df = materialise(spark.range(3))
    assert rows(materialised_df) == [(0,), (1,), (2,)]
    shared_dir = files.get_shared_folder(spark).removeprefix("file:")
    assert materialised_df.inputFiles() and all(
        shared_dir in path for path in materialised_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        files.get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=cluster_context
            )
        )
        == "/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
