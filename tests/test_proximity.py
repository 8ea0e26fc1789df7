"""Nearest stop, frequent-transit zones and connected components against brute force on small tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gapatlas import storage
from gapatlas.functions import geometry as geo
from gapatlas.operators import nearest
from gapatlas.plans import pipeline


@pytest.fixture(scope="module", params=["small", "odd"])
def stages(request, spark, small_dir, odd_dir_or_none):
    d = small_dir if request.param == "small" else odd_dir_or_none
    if d is None:
        pytest.skip("no odd-row tables")
    return pipeline.Stages(spark, d, storage.fresh_dir(spark, "test_proximity"))


@pytest.fixture(scope="module")
def odd_dir_or_none():
    import os

    from conftest import DATA_ROOT

    path = os.path.join(DATA_ROOT, "odd")
    return path if os.path.isdir(path) else None


def _stop_points(stops):
    return [(r["feed"], r["stop_id"], r["x"], r["y"])
            for r in stops.select("feed", "stop_id", "x", "y").collect() if r["x"] is not None and r["y"] is not None]


def test_nearest_stop_is_the_closest(stages):
    tracts, stops = stages.tracts(), stages.frequent_stops()
    pts = _stop_points(stops)
    centres = {r["GEOID"]: r["c"] for r in tracts.select("GEOID", geo.centroid(F.col("geometry")).alias("c")).collect()}
    got = {r["GEOID"]: r for r in nearest.nearest_stop(tracts, stops).collect()}
    assert set(got) == set(centres)
    for geoid, c in centres.items():
        row = got[geoid]
        if c is None or not pts:
            assert row["distance_ft"] is None
            continue
        best = min((math.hypot(x - c["x"], y - c["y"]), feed, sid) for feed, sid, x, y in pts)
        assert row["distance_ft"] == pytest.approx(best[0], rel=1e-12, abs=1e-6)
        assert (row["nearest_feed"], row["nearest_stop_id"]) == (best[1], best[2])


def _union_find_zones(pts, link):
    parent = list(range(len(pts)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(pts)):
        for j in range(i + 1, len(pts)):
            if math.hypot(pts[i][2] - pts[j][2], pts[i][3] - pts[j][3]) <= link:
                parent[find(i)] = find(j)
    members = {}
    for i in range(len(pts)):
        members.setdefault(find(i), []).append(i)
    out = {}
    for group in members.values():
        label = min((pts[i][0], pts[i][1]) for i in group)
        for i in group:
            out[(pts[i][0], pts[i][1])] = (label, len(group))
    return out
