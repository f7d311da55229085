import os

import pytest

os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark():
    from tickvane.session import build_session

    s = build_session("local[8]", shuffle_partitions=8, app="tickvane-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
