"""Covered areas within one grid cell: equal to those without a cell, whatever stops lie around it."""

from __future__ import annotations

import numpy as np
import pytest

from gapatlas.operators import area_kernel

CELL = (0.0, 0.0, 5000.0, 5000.0)
# A square with a hole, as (xs, ys, is_shell).
TRACT = [(np.array([1000.0, 3000.0, 3000.0, 1000.0]), np.array([1000.0, 1000.0, 3000.0, 3000.0]), True),
         (np.array([1500.0, 1500.0, 2000.0, 2000.0]), np.array([1500.0, 2000.0, 2000.0, 1500.0]), False)]
AREA = 2000.0**2 - 500.0**2
FAR = [(4900.0 + 10 * i, 4900.0) for i in range(50)]


def _with_rows_clipped(monkeypatch, *args, **kwargs) -> tuple[float, int]:
    rows, clip = [], area_kernel._clip_convex
    with monkeypatch.context() as m:
        m.setattr(area_kernel, "_clip_convex", lambda ax, *rest: rows.append(len(ax)) or clip(ax, *rest))
        return area_kernel.covered_area(*args, **kwargs), sum(rows)


def test_stops_out_of_reach_take_no_work(monkeypatch):
    near = [(900.0, 2000.0), (2900.0, 1100.0)]
    area, work = _with_rows_clipped(monkeypatch, TRACT, near, 800.0, cell=CELL)
    assert _with_rows_clipped(monkeypatch, TRACT, near + FAR, 800.0, cell=CELL) == (area, work)
    assert area == pytest.approx(area_kernel.covered_area(TRACT, near + FAR, 800.0), rel=1e-9)
    assert area_kernel.covered_area(TRACT, FAR, 800.0, cell=CELL) == 0.0


def test_one_catchment_around_a_tract_settles_it(monkeypatch):
    around = [(2000.0 + i, 2100.0) for i in range(40)]
    area, work = _with_rows_clipped(monkeypatch, TRACT, around, 2640.0, cell=CELL)
    assert area == pytest.approx(AREA, rel=1e-12)
    assert work == 8  # the tract's own edges


@pytest.mark.parametrize("radius", [400.0, 1500.0, 2640.0, 9000.0])
def test_cells_add_up(radius):
    """The tract cut by four cells, with a repeated stop, against the same area in one piece."""
    stops = [(1200.0, 2500.0), (1200.0, 2500.0), (2600.0, 1400.0), (3900.0, 3100.0)]
    cells = [(x, y, x + 1700.0, y + 1700.0) for x in (100.0, 1800.0) for y in (100.0, 1800.0)]
    parts = sum(area_kernel.covered_area(TRACT, stops, radius, cell=c) for c in cells)
    assert parts == pytest.approx(area_kernel.covered_area(TRACT, stops, radius), rel=1e-9)


def test_empty_rows():
    assert area_kernel.covered_area([], [(0.0, 0.0)], 2640.0, cell=CELL) == 0.0
    assert area_kernel.covered_area(TRACT, [], 2640.0, cell=CELL) == 0.0
    assert area_kernel.covered_area(None, [(2500.0, 2500.0)], 9000.0, cell=CELL) == 5000.0**2
