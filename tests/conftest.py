import os
import shutil
from pathlib import Path

import pytest
from almoner.session import build_session, temporary_settings
from almoner.sources.workspace import Workspace
from tests import builders
from tests.dataset import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Let the sessions in the entry point tests share generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        # Use a time zone with daylight saving to expose unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the sample data folder: 10,000 generated grants with their revisions, deliveries and lookups."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Write a few hundred edge-case rows to a temporary folder and return its path."""
    return builders.write_tables(
        tmp_path_factory.mktemp("odd"), **builders.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Write an empty table for every schema to a temporary folder and return its path."""
    return builders.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(builders.SCHEMAS, ())
    )


@pytest.fixture(scope="session")
def sample(spark, sample_folder) -> Dataset:
    return Dataset(spark, sample_folder)


@pytest.fixture(scope="session")
def odd(spark, odd_folder) -> Dataset:
    return Dataset(spark, odd_folder)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "output"))


@pytest.fixture
def many_tasks(spark):
    """Disable adaptive partition coalescing so that small tables keep multiple partitions."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
