import os
from pathlib import Path

import pytest

from schemewatch.session import get_session
from schemewatch.warehouse import Warehouse
from tests.messy_extract import write_messy_extract
from tests.site import write_site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset and daylight saving to expose any dependence on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_extract() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_extract(spark, tmp_path_factory) -> str:
    return write_messy_extract(tmp_path_factory.mktemp("messy"), seed=7)


@pytest.fixture(scope="session", params=["sample_extract", "messy_extract"])
def any_extract(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def site(spark, tmp_path) -> Path:
    return write_site(spark, tmp_path)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins, so joins are planned as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def without_adaptive_execution(spark):
    """Disable adaptive query execution, so small shuffle partitions are not coalesced."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")
