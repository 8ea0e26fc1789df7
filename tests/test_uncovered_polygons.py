"""Tract-minus-catchments polygons: areas against closed forms and the coverage kernel."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapatlas.operators import area_kernel, coverage, difference_kernel
from gapatlas.plans import pipeline
from gapatlas import storage

R = 2640.0
N = 64
GON = 0.5 * N * R * R * math.sin(2 * math.pi / N)

# A 10,000 ft square, clockwise as in the boundary tables, and a small square hole.
SQUARE = (np.array([0, 0, 1e4, 1e4, 0.0]), np.array([0, 1e4, 1e4, 0, 0.0]), True)
HOLE = (np.array([100, 100, 300, 300, 100.0]), np.array([100, 300, 300, 100, 100.0]), False)
CELL = (0.3, 0.2, 5280.3, 5280.2)


def _signed(ring):
    x, y = ring[:, 0], ring[:, 1]
    return 0.5 * float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))


def test_catchment_inside_tract_leaves_a_hole():
    parts, area = difference_kernel.uncovered_polygons([SQUARE], [[5000, 5000]], R, N)
    assert area == pytest.approx(1e8 - GON, rel=1e-12)
    assert len(parts) == 1 and len(parts[0]) == 2
    shell, hole = parts[0]
    assert _signed(shell) < 0 < _signed(hole)
    assert np.array_equal(shell[0], shell[-1]) and np.array_equal(hole[0], hole[-1])


def test_no_catchment_keeps_the_tract():
    parts, area = difference_kernel.uncovered_polygons([SQUARE, HOLE], [], R, N)
    assert area == pytest.approx(1e8 - 4e4, rel=1e-12)
    assert len(parts) == 1 and len(parts[0]) == 2


def test_fully_covered_tract_gives_nothing():
    small = (np.array([0, 0, 10, 10, 0.0]), np.array([0, 10, 10, 0, 0.0]), True)
    parts, area = difference_kernel.uncovered_polygons([small], [[5, 5]], R, N)
    assert parts == [] and area == 0.0


@pytest.mark.parametrize("cell", [None, CELL])
@pytest.mark.parametrize("centres", [
    [[5000, 5000], [6000, 5000], [0, 0]],
    [[5000, 5000], [5000, 5000], [9990, 10]],
    [[200, 200], [2000, 7000], [8000, 2500], [4000, 4000], [4100, 4050]],
])
def test_area_matches_coverage_kernel(centres, cell):
    rings = [SQUARE, HOLE]
    # The cell lies inside the square and holds the whole hole.
    whole = area_kernel.polygon_area(rings) if cell is None else 5280.0 ** 2 - 4e4
    covered = area_kernel.covered_area(rings, np.array(centres, float), R, N, cell=cell)
    parts, area = difference_kernel.uncovered_polygons(rings, centres, R, N, cell=cell)
    assert area == pytest.approx(whole - covered, rel=1e-9, abs=1e-6)
    for part in parts:
        assert _signed(part[0]) < 0
        assert all(_signed(h) > 0 for h in part[1:])


def test_pieces_add_up_to_desert_area(spark, small_dir):
    stages = pipeline.Stages(spark, small_dir, storage.fresh_dir(spark, "test_difference"))
    tracts, stops = stages.tracts(), stages.frequent_stops()
    pieces = coverage.uncovered_parts(tracts, stops).groupBy("GEOID").agg(F.sum("area_ft2").alias("pieces_ft2"))
    desert = coverage.tract_coverage(tracts, stops).select("GEOID", "desert_ft2")
    rows = desert.join(pieces, "GEOID", "left").collect()
    assert rows
    for r in rows:
        assert (r["pieces_ft2"] or 0.0) == pytest.approx(r["desert_ft2"], rel=1e-9, abs=1.0)
