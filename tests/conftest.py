import os
import re
from pathlib import Path

import pytest

from tests.support import TableWriter
from wickwatch.session import build_session
from wickwatch.sources.sinks import ParquetTable

# On a local disk, the default streaming checkpoint manager spawns several processes for every file rename.
LOCAL_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The test data spans this time zone's DST transition on 2025-03-30, which exposes any dependence on the zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.sql.streaming.checkpointFileManagerClass": LOCAL_CHECKPOINT_MANAGER,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def scalable_writes(monkeypatch):
    """Fail table writes that use a cross join, a row-at-a-time UDF or a single-partition shuffle of unaggregated rows."""
    original_writer = ParquetTable._writer

    def checked_writer(table, df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        violation = re.search(
            r"CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition.*\n(?!.*partial_)",
            plan,
        )
        assert not violation, f"{table.path} is written by\n{plan}"
        return original_writer(table, df)

    monkeypatch.setattr(ParquetTable, "_writer", checked_writer)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def tables(spark, tmp_path):
    """An input directory whose tables are empty until the test populates them."""
    return TableWriter(tmp_path / "input")


@pytest.fixture(scope="module")
def module_tables(spark, tmp_path_factory):
    """Module-scoped version of `tables`, for input shared by all tests in a module."""
    return TableWriter(tmp_path_factory.mktemp("module") / "input")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
