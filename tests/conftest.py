import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_dir():
    # The folder holding sf0.001, sf0.01, sf0.1 and odd.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from marketspark.session import build_session

    session = build_session("local[*]", partitions=8)
    yield session
    session.stop()
