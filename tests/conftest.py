import os

import pytest

from riverbed.session import local_session


def data_root(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="riverbed-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    path = data_root("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path
