import os
import tempfile

import pytest

from reelstack.session import build_session

RAW_TABLES = ["ratings", "movies", "links", "rating_files", "item_vectors", "feed_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelstack-tests-")
    session = build_session(
        master="local[4]", shuffle_partitions=8, checkpoint_dir=f"{scratch}/checkpoints"
    )
    session.conf.set("spark.reelstack.output.dir", f"{scratch}/output")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="reelstack-case-")
