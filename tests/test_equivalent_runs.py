"""Streaming and restarted runs give the same tables as one batch run."""

from __future__ import annotations

import pytest

from gapatlas import jobs

from conftest import rows_of


@pytest.mark.parametrize("stream, batch", [
    ("vehicle_table_stream", "vehicle_table"),
    ("frequent_stops_stream", "high_frequency_stops"),
    ("access_gap_restart", "access_gap_summary"),
])
def test_same_rows(spark, small_dir, stream, batch):
    got = getattr(jobs, stream)(spark, small_dir)
    want = getattr(jobs, batch)(spark, small_dir)
    cols = [c for c in want.columns if c in got.columns]
    assert cols
    assert rows_of(got, cols) == rows_of(want, cols)
