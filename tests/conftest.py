import os
import tempfile

import pytest

from orchard.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 8, "orchard-tests")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orchard-ckpt-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="orchard-test-")
