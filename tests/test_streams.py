"""Streams of several batches, with late and repeated rows and a restart, against one batch run over all rows."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from gapatlas import jobs, storage
from gapatlas.streaming import vehicles_stream

from conftest import rows_of


def land(source, folder, files: range, of: int = 6) -> None:
    """Files of the source's rows in no order; each file repeats rows of the one before it."""
    table = pq.read_table(source)
    order = np.random.default_rng(7).permutation(len(table))
    for i in files:
        start, end = len(table) * i // of, len(table) * (i + 1) // of
        pq.write_table(table.take(order[max(0, start - (end - start) // 3):end]), folder / f"{i}.parquet")


@pytest.mark.parametrize("stream, source, batch, columns", [
    (vehicles_stream, "census_payloads", jobs.vehicle_table, ["GEOID", "total_households", "zero_veh_households", "pct_zero_veh"]),
])
def test_batches_late_rows_and_a_restart(spark, small_dir, tmp_path, stream, source, batch, columns):
    out, landed = storage.fresh_dir(spark, "stream"), f"{small_dir}/{source}.parquet"
    land(landed, tmp_path, range(3))
    stream.run_to_end(spark, small_dir, out, source_dir=str(tmp_path), file_glob="*.parquet")
    land(landed, tmp_path, range(3, 6))
    restarted = stream.run_to_end(spark, small_dir, out, source_dir=str(tmp_path), file_glob="*.parquet")
    want = rows_of(batch(spark, small_dir), columns)
    assert rows_of(restarted, columns) == want and want
    assert rows_of(stream.run_to_end(spark, small_dir, out, source_dir=str(tmp_path), file_glob="*.parquet"), columns) == want


@pytest.mark.parametrize("job, source, batch, columns", [
    (jobs.vehicle_table_stream, "census_payloads", jobs.vehicle_table, ["GEOID", "total_households", "zero_veh_households", "pct_zero_veh"]),
    (jobs.frequent_stops_stream, "gtfs_stop_times", jobs.high_frequency_stops, ["feed", "stop_id", "min_headway_sec", "min_headway_min"]),
])
def test_table_in_a_folder_of_files(spark, small_dir, tmp_path, job, source, batch, columns):
    for name in ("census_payloads", "gtfs_stops", "gtfs_trips", "gtfs_stop_times"):
        if name != source:
            (tmp_path / f"{name}.parquet").symlink_to(f"{small_dir}/{name}.parquet")
    (tmp_path / f"{source}.parquet").mkdir()
    land(f"{small_dir}/{source}.parquet", tmp_path / f"{source}.parquet", range(2), of=2)
    want = rows_of(batch(spark, small_dir), columns)
    assert rows_of(job(spark, str(tmp_path)), columns) == want and want
