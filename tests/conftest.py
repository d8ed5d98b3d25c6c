import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from tavola import get_session

    session = get_session(app="tavola-tests", master="local[4]", shuffle_partitions=8,
                          conf={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding the sf0.001, sf0.01 and sf0.1 samples."""
    return os.environ["TEST_DATA_DIR"]
