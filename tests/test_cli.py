import pytest

from tests.support import at, candle, rows
from wickwatch import cli
from wickwatch.catalog import discover_jobs
from wickwatch.functions.metrics import Selector
from wickwatch.models.examples import RollingMedian
from wickwatch.operators.alerting import Rule


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_lists_all_jobs_with_descriptions(capsys):
    cli.main([])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(discover_jobs())


def test_runs_job_with_input_output_and_settings(spark, tables, output_dir):
    data_dir = tables.put(
        "candles",
        [candle(n, at(minutes=n), price) for n, price in enumerate([50.0, 1.0, 2.0])],
    )
    options = [
        "--set",
        "settings.method=drift",
        "--set",
        "settings.lookback=2",
        "--set",
        "settings.pred_len=2",
    ]
    cli.main(
        [
            "forecast_table_refresh",
            "--input",
            data_dir,
            "--output",
            output_dir,
            *options,
        ]
    )
    assert rows(
        spark.read.parquet(f"{output_dir}/series_forecasts"), "step", "close"
    ) == [(1, 3.0), (2, 4.0)]
    cli.main(["candle_feed_quality", "--input", data_dir, "--output", output_dir])
    assert rows(
        spark.read.parquet(f"{output_dir}/candle_feed_quality"),
        "series_id",
        "delivered",
    ) == [("A", 3)]


@pytest.mark.parametrize(
    "job, assignment, expected",
    [
        ("log_search", 'phrases=["a", "b"]', ["a", "b"]),
        ("slo_report", "day=2025-03-31", "2025-03-31"),
        (
            "instant_values",
            'selectors={"alive": {"name": "up"}}',
            {"alive": Selector("up")},
        ),
        (
            "forecast_user_model",
            "load_model=wickwatch.models.examples:RollingMedian",
            RollingMedian,
        ),
        (
            "alert_evaluation",
            'rules=[{"name": "idle", "signal": "concurrency", "comparison": "<", "threshold": 1}]',
            (Rule("idle", "concurrency", "<", 1),),
        ),
    ],
)
def test_parses_options_from_json(job, assignment, expected):
    assert list(cli.parse_options(discover_jobs()[job], [assignment]).values()) == [
        expected
    ]


def test_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["log_search", "--input", "anywhere", "--set", "levle=INFO"])
    assert "it has level, phrases" in capsys.readouterr().err
