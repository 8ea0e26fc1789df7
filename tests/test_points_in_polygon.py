"""Containment of points, tested one by one and many at once."""

from __future__ import annotations

import sys

import numpy as np

from gapatlas.operators.area_kernel import points_in_polygon


def _star(corners: int) -> np.ndarray:
    """Edges of a star whose corners lie on whole heights too."""
    angle = 2 * np.pi * np.arange(corners) / corners
    reach = np.where(np.arange(corners) % 2, 40.0, 100.0)
    x, y = reach * np.cos(angle), np.round(reach * np.sin(angle))
    return np.stack([x, y, np.roll(x, -1), np.roll(y, -1)], axis=1)


def _calls(edges: np.ndarray) -> int:
    seen, points = [], np.array([1.0, 5.0, 90.0])
    before = sys.getprofile()
    sys.setprofile(lambda frame, event, arg: seen.append(event))
    try:
        points_in_polygon(points, points, edges)
    finally:
        sys.setprofile(before)
    return len(seen)


def test_small_polygons_are_tested_in_one_pass():
    assert _calls(_star(8)) == _calls(_star(200))


def test_single_points_agree_with_many():
    edges = _star(60)
    x, y = (c.ravel() for c in np.meshgrid(np.linspace(-110, 110, 45), np.arange(-110.0, 111.0, 5.0)))
    x, y = np.append(x, edges[:, 0]), np.append(y, edges[:, 1])  # corners too
    together = points_in_polygon(x, y, edges)
    assert together.tolist() == [bool(points_in_polygon(x[i:i + 1], y[i:i + 1], edges)[0]) for i in range(len(x))]
    assert 0 < together.sum() < len(x)


def test_nothing_to_test():
    assert points_in_polygon(np.empty(0), np.empty(0), _star(8)).tolist() == []
    assert points_in_polygon(np.zeros(2), np.zeros(2), np.empty((0, 4))).tolist() == [False, False]
