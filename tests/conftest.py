import os
import tempfile
import time

# Timestamps collected from Spark are naive local times; read them as UTC.
os.environ["TZ"] = "UTC"
time.tzset()

import pytest

from ledgerline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="ledgerline-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"
