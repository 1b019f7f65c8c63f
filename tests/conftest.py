import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from cartwise.session import build_session
    scratch = tempfile.mkdtemp(prefix="cartwise-test-")
    session = build_session(master="local[4]", shuffle_partitions=8, driver_memory="6g",
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                   "spark.local.dir": f"{scratch}/local"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
