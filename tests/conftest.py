import os

import pytest

from gavel.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, app="gavel-tests", spark__sql__shuffle__partitions="8")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"
