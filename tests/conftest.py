import os

import pytest

from caskflow.session import build_session, checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="caskflow-tests", shuffle_partitions=8)
    checkpoint_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
