import os
import tempfile

import pytest

from urbangrid.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="urbangrid-tests", shuffle_partitions=8,
                            **{"spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]
