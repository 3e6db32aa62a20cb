import os
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")

from rillflow.session import local_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="rillflow-tests")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rillflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
