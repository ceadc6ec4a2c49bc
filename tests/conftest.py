import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


# Made up for the tests.
os.environ.setdefault("SWITCHYARD_PII_SECRET", "switchyard-demo-secret")


@pytest.fixture(scope="session")
def spark():
    from switchyard.session import local_session

    s = local_session(cores=8, shuffle_partitions=8, app="switchyard-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="switchyard-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="switchyard-test-")
