import os
from pathlib import Path

import pytest

from tests import odd_market
from wattloom.operators.series import BLOCK_ROWS_SETTING
from wattloom.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A zone with a half-hour offset and its own DST transitions exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data set sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    odd_market.write(data_dir)
    return str(data_dir)


@pytest.fixture
def block_rows(spark):
    """Yield a function that overrides the block size for one test, so small series take the long-series code path."""
    yield lambda n_rows: spark.conf.set(BLOCK_ROWS_SETTING, str(n_rows))
    spark.conf.unset(BLOCK_ROWS_SETTING)
