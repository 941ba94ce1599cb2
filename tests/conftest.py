import os

import pytest

from tests.awkward import write_edge_case_tables
from tests.support import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(sample_data):
    return os.path.join(sample_data, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_data):
    return os.path.join(sample_data, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
