import os
from pathlib import Path

import pytest

from stridelake.schemas import ALL_TABLES
from stridelake.session import build_session
from tests.support.awkward import EdgeCaseStore
from tests.support.landing import Landing
from tests.support.tables import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Disable the C2 JIT compiler: on tables this small, it costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # The DST transition on 2024-03-10 exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_store() -> str:
    """Return the path to a realistic sample dataset of twenty athletes."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_store(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    EdgeCaseStore(seed=int(os.environ.get("AWKWARD_SEED", "1"))).write(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_store(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ALL_TABLES:
        write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(scope="session", params=["sample_store", "awkward_store"])
def store_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def landing(tmp_path) -> Landing:
    return Landing(tmp_path)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
