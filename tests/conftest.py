import os

import pytest

from callstream.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="callstream-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def feed(spark):
    """Build a text feed (seq, arrival_ts, value) from a list of lines."""
    from datetime import datetime, timedelta, timezone

    def make(values, seqs=None):
        t0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
        seqs = seqs or list(range(len(values)))
        rows = [(s, t0 + timedelta(milliseconds=10 * s), v) for s, v in zip(seqs, values)]
        return spark.createDataFrame(rows, "seq long, arrival_ts timestamp, value string")
    return make
