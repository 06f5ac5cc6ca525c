import os
import tempfile

import pytest

from shopfloor.session import create_session


def data_dir(scale: str) -> str:
    """A test-table folder (``sf0.01``, ``odd``, ...) below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = create_session("local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
