import os
import uuid
from pathlib import Path

import pytest

from cardsieve import Folder, build_session
from cardsieve.session import LOCAL_DISK_SETTINGS
from tests import awkward
from tests.support import FileTopicStub, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "cardsieve-tests",
        # Retry failed tasks once, to mimic a cluster.
        "local[*, 2]",
        {
            **LOCAL_DISK_SETTINGS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # The tests compile thousands of tiny plans.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            # This zone has a DST gap on 2026-03-08, within the test data. Results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folders sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def work(spark, tmp_path):
    return Folder(spark, tmp_path / "work")


@pytest.fixture
def catalog(spark, tmp_path):
    """Create a database in the session catalog and return its name."""
    name = f"trial_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/catalog'")
    return name


@pytest.fixture
def inbox(spark, tmp_path):
    return FileTopicStub(spark, tmp_path / "inbox")
