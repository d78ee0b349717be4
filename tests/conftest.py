import os
import tempfile

import pytest

from shelfcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, driver_memory="8g")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shelfcast-run-")
