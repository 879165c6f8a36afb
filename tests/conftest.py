import os
from pathlib import Path

import pytest

from stockmart.session import local_session
from stockmart.snapshot import Snapshot
from stockmart.sources.warehouse import Warehouse
from tests.messy import write_messy_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = local_session(
        cores=8,
        settings={
            "spark.driver.memory": "2g",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Use a time zone with daylight saving to verify that no result depends on it.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session", params=["sf0.01", "messy"])
def data_dir(request, data_root, messy_dir) -> str:
    """Return a directory of input tables: realistic data or a small edge-case dataset."""
    return messy_dir if request.param == "messy" else str(data_root / request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def snapshot_of(spark, tmp_path):
    """Return a factory that builds a snapshot from rows keyed by table name."""
    return lambda **tables: Snapshot(spark, write_inputs(tmp_path / "inputs", **tables))
