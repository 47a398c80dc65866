import os
import tempfile

import pytest

from tallyline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tallyline-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tallyline-run-")
