import os
import tempfile

import pytest

from courtside.session import WORK_DIR_CONF, build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app="courtside-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="courtside-test-ckpt-"))
    if not session.conf.get(WORK_DIR_CONF, None):
        session.conf.set(WORK_DIR_CONF, tempfile.mkdtemp(prefix="courtside-test-work-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")
