"""One-pass sketches against exact answers: distinct trips per stop and headway quantiles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gapatlas import jobs
from gapatlas.operators import schedule
from gapatlas.sources import tables


@pytest.fixture(scope="module", params=["small", "odd"])
def data_dir(request, small_dir):
    if request.param == "small":
        return small_dir
    import os

    from conftest import DATA_ROOT

    path = os.path.join(DATA_ROOT, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables")
    return path


def test_trip_counts_within_bounds(spark, data_dir):
    st = tables.gtfs_stop_times(spark, data_dir)
    exact = st.groupBy("feed", "stop_id").agg(F.countDistinct("trip_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    got = jobs.stop_trip_count_approx(spark, data_dir)
    rows = got.join(exact, ["feed", "stop_id"], "full").collect()
    assert rows
    for r in rows:
        assert r["rows"] == r["n"]
        if r["exact"] < 100:
            assert r["trips_approx"] == r["exact"]
        else:
            assert abs(r["trips_approx"] - r["exact"]) <= 0.05 * r["exact"]


def test_headway_quantiles_within_rank_bounds(spark, data_dir):
    got = jobs.peak_headway_quantiles(spark, data_dir).collect()
    hw = schedule.arrival_headways(schedule.peak_arrivals(tables.gtfs_stop_times(spark, data_dir),
                                                          tables.gtfs_trips(spark, data_dir)))
    values = {}
    for r in hw.filter(F.col("headway_sec").isNotNull()).select("feed", "headway_sec").collect():
        values.setdefault(r["feed"], []).append(r["headway_sec"])
    assert {r["feed"] for r in got} == set(values)
    for r in got:
        vals = sorted(values[r["feed"]])
        n = len(vals)
        assert r["n"] == n
        # Ranks (from 1) held by the returned value; one of them must lie within q*n ± 0.01*n.
        lo = vals.index(r["headway_sec"]) + 1
        hi = n - vals[::-1].index(r["headway_sec"])
        assert lo - 0.01 * n <= r["q"] * n + 1e-9 and r["q"] * n - 1e-9 <= hi + 0.01 * n
