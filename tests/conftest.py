import os
import sys
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from periodwise.session import get_spark

    s = get_spark("local[4]", shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    # the folder holding sf0.001, sf0.01 and sf0.1 comes from the environment, with no default
    return os.environ["TEST_DATA_DIR"]
