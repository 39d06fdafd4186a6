from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from campaign_lift.operators.skew import HOT_KEY_ROWS_CONF
from campaign_lift.session import build_session
from campaign_lift.sources.workspace import CHECKPOINT_DIR_CONF
from tests import shops
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # A zone with daylight saving time exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # A low threshold lets small tables exercise the hot key code paths.
        HOT_KEY_ROWS_CONF: "25",
        CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return data directories by dataset name: a generated sample and the synthetic shop datasets."""
    dataset_dirs = {
        name: shops.write_dataset(tmp_path_factory.mktemp(name), **build())
        for name, build in shops.DATASET_BUILDERS.items()
    }
    return {"sample": get_sample_data_dir("sf0.001"), **dataset_dirs}
