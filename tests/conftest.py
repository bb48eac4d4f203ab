import os

import pytest

from pricelake.session import build_session, shared_dir


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "pricelake-tests", shuffle_partitions=8)
    # uses spark.checkpoint.dir when set, else a new local folder
    shared_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def sf0001():
    return sf_dir("0.001")
