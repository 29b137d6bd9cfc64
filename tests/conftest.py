"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing sample datasets such as ``sf0.001``."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from skyledger.session import build_session
from skyledger.sources.lake import Lake, Table
from skyledger.sources.layout import TableSpec
from tests.awkward_data import build_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with different non-UTC session and JVM time zones to expose dependence on either."""
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Duser.timezone=Asia/Kolkata -Dderby.system.home={temp_dir}",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of the sample data sets.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward_dir) -> str:
    return str(samples / "sf0.001") if request.param == "sample" else awkward_dir


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Return a context manager that simulates an application crash right after the first write to a given table."""

    @contextmanager
    def inject_failure(spec: TableSpec):
        original_write = Table._write

        def write_then_fail(table: Table, *args, **kwargs) -> None:
            original_write(table, *args, **kwargs)
            if (table.spec.layer, table.spec.name) == (spec.layer, spec.name):
                raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Table, "_write", write_then_fail)
            yield

    return inject_failure
