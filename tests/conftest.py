import os
import tempfile

import pytest

from tidemark.session import build_session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tidemark-tests-")
    s = build_session("local[4]", 4, spark__checkpoint__dir=f"{work}/checkpoints",
                      spark__sql__warehouse__dir=f"{work}/warehouse")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture(params=["odd", "sf0.01"])
def tables(request):
    """Both the table copy with nulls and repeats and the regular small tables."""
    return data_dir(request.param)
