"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd
(a small copy of the tables with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from gapatlas.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
RAW_TABLES = ("census_payloads", "tract_shapes", "gtfs_stops", "gtfs_trips", "gtfs_calendar", "gtfs_stop_times")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(DATA_ROOT, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables under TEST_DATA_DIR")
    return path


def rows_of(df, columns=None, digits: int = 6) -> list[tuple]:
    """Collected rows as sorted tuples, floats rounded, NaN read as NULL."""
    import math

    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, digits)
        return v

    cols = columns or df.columns
    out = [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))
