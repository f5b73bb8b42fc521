import os
from pathlib import Path

import pytest

from placelake.lake import Lake
from placelake.session import create_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with DST that is neither UTC nor local time, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sf0.01", "odd"])
def any_dir(request, data_root) -> str:
    """Parametrize over the standard dataset and a variant with nulls, duplicate rows and duplicate keys."""
    dataset_dir = data_root / request.param
    if request.param == "odd" and not dataset_dir.exists():
        pytest.skip("there is no copy of the tables with odd rows")
    return str(dataset_dir)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
