"""Boundaries that cross themselves, redrawn around what they enclose.

Published boundaries sometimes have a small loop where a line doubles back over itself. A loop runs
the wrong way round, so areas taken along the boundary would count it as missing.
"""

from __future__ import annotations

import numpy as np

from gapatlas.operators.area_kernel import _pieces, _segment_crossings, points_in_polygon
from gapatlas.operators.difference_kernel import chain_rings

#: How far beside a boundary line to look for the polygon's inside, in feet.
BESIDE_FT = 1e-3


def without_crossings(rings: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The same open rings, or, if lines cross, rings with the enclosed area on their left.

    Enclosed is what an odd number of rings surround, as for polygons with holes. Lines that cross
    without enclosing anything leave no ring.
    """
    shift = np.array([rings[0][0][0], rings[0][1][0]])
    edges = np.concatenate([np.stack([x, y, np.roll(x, -1), np.roll(y, -1)], axis=1) for x, y in rings]) - np.tile(shift, 2)
    edges = edges[(edges[:, :2] != edges[:, 2:]).any(axis=1)]  # a repeated vertex makes a line without a direction
    edge, at = _segment_crossings(edges, edges)
    inner = (at > 1e-9) & (at < 1 - 1e-9)
    if not inner.any():
        return rings
    edge, start, end = _pieces(len(edges), edge[inner], at[inner])
    origin, along = edges[edge, :2], edges[edge, 2:] - edges[edge, :2]
    middle = origin + ((start + end) / 2)[:, None] * along
    left = np.stack([-along[:, 1], along[:, 0]], axis=1) * (BESIDE_FT / np.hypot(*along.T))[:, None]
    in_left, in_right = (points_in_polygon(*(middle + side).T, edges) for side in (left, -left))
    pieces = np.hstack([origin + start[:, None] * along, origin + end[:, None] * along])
    pieces[in_right] = pieces[in_right][:, [2, 3, 0, 1]]
    return [tuple((ring[:-1] + shift).T) for ring in chain_rings(pieces[in_left != in_right])]
