from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallygram.operators.joins import BROADCAST_SETTING
from tallygram.session import build_session
from tallygram.sinks.deliveries import AppendTable
from tests.builders import large_scale_session, write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry each failed task once to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def at_scale(spark: SparkSession) -> SparkSession:
    return large_scale_session(spark, partitions=5)


@pytest.fixture(scope="session")
def mid_scale(spark: SparkSession) -> SparkSession:
    """Return a session whose broadcast threshold fits a 100-key Bloom filter but not a 10-row table."""
    session = large_scale_session(spark, partitions=3)
    session.conf.set(BROADCAST_SETTING, "128")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stop_once(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a function that makes a table's next `deliver` call fail, either before or just after the write."""

    def inject_failure(table: AppendTable, *, after_storing: bool = False) -> None:
        original_deliver = table.deliver

        def failing_deliver(label: str, df: DataFrame) -> None:
            monkeypatch.setattr(table, "deliver", original_deliver)
            if after_storing:
                original_deliver(label, df)
            raise OSError("stopped for the test")

        monkeypatch.setattr(table, "deliver", failing_deliver)

    return inject_failure


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def tables(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
