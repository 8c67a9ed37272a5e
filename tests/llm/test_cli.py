import runpy

from tests.llm.support import read_parquet_rows


def test_cli_runs_corpus_job_with_options(spark, sample_dir, output_dir, monkeypatch):
    rules = 'rules=[["block", "net", ""]]'
    monkeypatch.setattr(
        "sys.argv",
        [
            "",
            "url_verdicts",
            "--input",
            sample_dir,
            "--output",
            output_dir,
            "--set",
            rules,
        ],
    )
    runpy.run_module("wickwatch.llm", run_name="__main__")
    output_rows = spark.read.parquet(f"{output_dir}/url_verdicts").collect()
    assert len(output_rows) == len(read_parquet_rows(sample_dir, "pages", "page_id"))
    assert all(
        (row.verdict == "block") == row.host.endswith(".net") for row in output_rows
    )


def test_cli_formats_conversations(spark, sample_dir, output_dir, monkeypatch):
    options = [
        "--input",
        sample_dir,
        "--output",
        output_dir,
        "--set",
        "template.turn_start=<|start|>",
    ]
    monkeypatch.setattr("sys.argv", ["", "chat_examples", *options])
    runpy.run_module("wickwatch.llm", run_name="__main__")
    output_rows = spark.read.parquet(f"{output_dir}/chat_examples").collect()
    turn_headers = [
        segment.text for row in output_rows for segment in row.segments[::3]
    ]
    roles = read_parquet_rows(sample_dir, "conversations", "role")
    assert sorted(turn_headers) == sorted(
        f"<|start|>{role or ''}\n" for (role,) in roles
    )
