"""Desert shares of the coverage kernel against point sampling of each tract."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest

from gapatlas import defaults, storage
from gapatlas.operators import area_kernel, coverage
from gapatlas.plans import pipeline

GRID = 120


def _inside_polygon(px, py, rings):
    inside = np.zeros(len(px), dtype=bool)
    for ring in rings:
        xs = np.array([v["x"] for v in ring])
        ys = np.array([v["y"] for v in ring])
        x0, y0, x1, y1 = xs[:-1], ys[:-1], xs[1:], ys[1:]
        for s in range(0, len(px), 2000):
            qx, qy = px[s:s + 2000, None], py[s:s + 2000, None]
            straddle = (y0 > qy) != (y1 > qy)
            with np.errstate(divide="ignore", invalid="ignore"):
                xc = x0 + (qy - y0) * (x1 - x0) / (y1 - y0)
            inside[s:s + 2000] ^= (np.count_nonzero(straddle & (qx < xc), axis=1) % 2) == 1
    return inside


def _inside_any_catchment(px, py, centres):
    n = defaults.BUFFER_SEGMENTS
    mid = 2 * math.pi * (np.arange(n) + 0.5) / n
    normals = np.stack([np.cos(mid), np.sin(mid)], axis=1)
    apothem = defaults.BUFFER_RADIUS_FT * math.cos(math.pi / n)
    hit = np.zeros(len(px), dtype=bool)
    for cx, cy in centres:
        d = (px - cx)[:, None] * normals[None, :, 0] + (py - cy)[:, None] * normals[None, :, 1]
        hit |= np.all(d <= apothem, axis=1)
    return hit


def test_desert_share_matches_sampling(spark, small_dir):
    stages = pipeline.Stages(spark, small_dir, storage.fresh_dir(spark, "test_sampling"))
    tracts, stops = stages.tracts(), stages.frequent_stops()
    centres = [(r["x"], r["y"]) for r in stops.select("x", "y").collect() if r["x"] is not None]
    measured = {r["GEOID"]: (r["desert_ft2"], r["area_ft2"])
                for r in coverage.tract_coverage(tracts, stops).select("GEOID", "desert_ft2", "area_ft2").collect()}
    checked = 0
    for t in tracts.select("GEOID", "geometry").collect():
        rings = [ring for part in t["geometry"] for ring in part]
        xs = np.array([v["x"] for ring in rings for v in ring])
        ys = np.array([v["y"] for ring in rings for v in ring])
        gx, gy = np.meshgrid(np.linspace(xs.min(), xs.max(), GRID), np.linspace(ys.min(), ys.max(), GRID))
        px, py = gx.ravel(), gy.ravel()
        inside = _inside_polygon(px, py, rings)
        if inside.sum() < 200:
            continue
        near = [c for c in centres if xs.min() - 3000 <= c[0] <= xs.max() + 3000 and ys.min() - 3000 <= c[1] <= ys.max() + 3000]
        uncovered = inside & ~_inside_any_catchment(px, py, near)
        sampled = uncovered.sum() / inside.sum()
        desert, area = measured[t["GEOID"]]
        assert desert / area == pytest.approx(sampled, abs=0.03)
        checked += 1
    assert checked > 0


def test_crowded_catchments_need_little_memory():
    """A hundred stops in a row: their union has a closed form, and hidden parts of catchments take no memory."""
    n, apart, radius, segments = 100, 10.0, 2640.0, 64
    stops = np.array([(apart * i, 0.0) for i in range(n)])
    tracemalloc.start()
    area = area_kernel.covered_area(None, stops, radius, segments, cell=(-5000.0, -5000.0, 7000.0, 5000.0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    one = segments / 2 * radius**2 * math.sin(2 * math.pi / segments)
    notch = apart**2 / 4 * math.tan(math.pi / segments)  # above and below, between neighbours
    assert area == pytest.approx(one + (n - 1) * (2 * radius * apart - 2 * notch), rel=1e-9)
    assert peak < 400e6
