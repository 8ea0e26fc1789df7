"""Polygons of a tract minus a union of walking catchments, within one grid cell.

The region is ``T ∩ K \\ U`` (tract, cell, catchment union).  Its boundary is
made of three kinds of pieces, found the same way the area kernel finds the
boundary of ``T ∩ K ∩ U``: every edge is split where it meets the other
boundaries and each piece is kept by the position of its midpoint.

- tract edges inside the cell and outside every catchment, as oriented;
- cell edges inside the tract and outside every catchment, counter-clockwise;
- catchment edges inside the cell and the tract and outside every other
  catchment, reversed, because the region lies outside the catchment.

With the region always on the left of its pieces, every vertex has as many
pieces leaving as arriving, so walking from piece to piece (end to matching
start) closes rings.  Counter-clockwise rings are shells and clockwise rings
holes; each hole joins the smallest shell around it.  Output rings follow the
convention of the boundary tables: shells clockwise, holes counter-clockwise,
first vertex repeated at the end.
"""

from __future__ import annotations

import numpy as np

from gapatlas.operators.area_kernel import (
    _clip_box,
    _clip_convex,
    _in_any_catchment,
    _pairs_bbox,
    _pieces,
    _segment_crossings,
    catchment_shape,
    oriented_edges,
    points_in_polygon,
)

# End points closer than this (feet) are the same vertex when rings are chained.
SNAP_FT = 1e-4
# Rings enclosing less than this many square feet are slivers of rounding.
MIN_RING_FT2 = 1e-6


def _kept_pieces(segs, bp_s, bp_t, keep, reverse=False):
    """Pieces of ``segs`` split at the breakpoints and accepted by ``keep(mx, my, piece_segment)``."""
    bp_s = np.concatenate(bp_s) if bp_s else np.zeros(0, np.int64)
    bp_t = np.concatenate(bp_t) if bp_t else np.zeros(0)
    ps, s, e = _pieces(len(segs), bp_s.astype(np.int64), bp_t)
    if len(ps) == 0:
        return np.zeros((0, 4))
    ax, ay = segs[ps, 0], segs[ps, 1]
    dx, dy = segs[ps, 2] - ax, segs[ps, 3] - ay
    mid = (s + e) / 2.0
    ok = keep(ax + mid * dx, ay + mid * dy, ps)
    ps, s, e, ax, ay, dx, dy = ps[ok], s[ok], e[ok], ax[ok], ay[ok], dx[ok], dy[ok]
    out = np.stack([ax + s * dx, ay + s * dy, ax + e * dx, ay + e * dy], axis=1)
    return out[:, [2, 3, 0, 1]] if reverse else out


def uncovered_pieces(tedges, cx, cy, radius: float, segments: int, box=None) -> np.ndarray:
    """Directed boundary pieces (N, 4) of T ∩ K minus U, with the region on their left.

    ``tedges`` are oriented tract edges (shells counter-clockwise) in the same
    local coordinates as the centres ``cx``, ``cy`` and the ``box``.
    """
    verts, normals, apothem = catchment_shape(radius, segments)
    m = len(cx)
    out = []

    def outside_catchments(mx, my, exclude=None):
        return ~_in_any_catchment(mx, my, cx, cy, normals, apothem, radius, exclude=exclude)

    def inside_box(mx, my):
        if box is None:
            return np.ones(len(mx), dtype=bool)
        return (mx >= box[0]) & (mx <= box[2]) & (my >= box[1]) & (my <= box[3])

    # 1. Tract edges.
    ax, ay = tedges[:, 0], tedges[:, 1]
    dx, dy = tedges[:, 2] - ax, tedges[:, 3] - ay
    bp_s, bp_t = [], []
    if box is not None:
        k0, k1 = _clip_box(ax, ay, dx, dy, box)
        idx = np.arange(len(ax))
        ok = k1 > k0
        bp_s += [idx[ok], idx[ok]]
        bp_t += [k0[ok], k1[ok]]
    if m:
        pe, pc = _pairs_bbox(np.minimum(ax, ax + dx), np.minimum(ay, ay + dy),
                             np.maximum(ax, ax + dx), np.maximum(ay, ay + dy), cx, cy, radius)
        if len(pe):
            b0, b1 = _clip_convex(ax[pe], ay[pe], dx[pe], dy[pe], cx[pc], cy[pc], normals, apothem)
            ok = b1 > b0
            bp_s += [pe[ok], pe[ok]]
            bp_t += [b0[ok], b1[ok]]
    out.append(_kept_pieces(tedges, bp_s, bp_t, lambda mx, my, ps: inside_box(mx, my) & outside_catchments(mx, my)))

    # 2. Cell edges.
    if box is not None:
        bx0, by0, bx1, by1 = box
        kseg = np.array([[bx0, by0, bx1, by0], [bx1, by0, bx1, by1], [bx1, by1, bx0, by1], [bx0, by1, bx0, by0]])
        kx, ky = kseg[:, 0], kseg[:, 1]
        kdx, kdy = kseg[:, 2] - kx, kseg[:, 3] - ky
        bp_s, bp_t = [], []
        if m:
            pk, pc = _pairs_bbox(np.minimum(kx, kx + kdx), np.minimum(ky, ky + kdy),
                                 np.maximum(kx, kx + kdx), np.maximum(ky, ky + kdy), cx, cy, radius)
            if len(pk):
                b0, b1 = _clip_convex(kx[pk], ky[pk], kdx[pk], kdy[pk], cx[pc], cy[pc], normals, apothem)
                ok = b1 > b0
                bp_s += [pk[ok], pk[ok]]
                bp_t += [b0[ok], b1[ok]]
        s_idx, t_val = _segment_crossings(kseg, tedges)
        bp_s.append(s_idx)
        bp_t.append(t_val)
        out.append(_kept_pieces(kseg, bp_s, bp_t,
                                lambda mx, my, ps: outside_catchments(mx, my) & points_in_polygon(mx, my, tedges)))

    # 3. Catchment edges, reversed.
    if m:
        vx = cx[:, None] + verts[None, :, 0]
        vy = cy[:, None] + verts[None, :, 1]
        bseg = np.stack([vx.ravel(), vy.ravel(), np.roll(vx, -1, axis=1).ravel(), np.roll(vy, -1, axis=1).ravel()], axis=1)
        owner = np.repeat(np.arange(m), segments)
        sx, sy = bseg[:, 0], bseg[:, 1]
        sdx, sdy = bseg[:, 2] - sx, bseg[:, 3] - sy
        bp_s, bp_t = [], []
        if box is not None:
            k0, k1 = _clip_box(sx, sy, sdx, sdy, box)
            idx = np.arange(len(bseg))
            ok = k1 > k0
            bp_s += [idx[ok], idx[ok]]
            bp_t += [k0[ok], k1[ok]]
        if m > 1:
            pe, pc = _pairs_bbox(np.minimum(sx, sx + sdx), np.minimum(sy, sy + sdy),
                                 np.maximum(sx, sx + sdx), np.maximum(sy, sy + sdy), cx, cy, radius)
            keep = pc != owner[pe]
            pe, pc = pe[keep], pc[keep]
            if len(pe):
                b0, b1 = _clip_convex(sx[pe], sy[pe], sdx[pe], sdy[pe], cx[pc], cy[pc], normals, apothem)
                ok = b1 > b0
                bp_s += [pe[ok], pe[ok]]
                bp_t += [b0[ok], b1[ok]]
        s_idx, t_val = _segment_crossings(bseg, tedges)
        bp_s.append(s_idx)
        bp_t.append(t_val)

        def keep3(mx, my, ps):
            ok = inside_box(mx, my) & outside_catchments(mx, my, exclude=owner[ps])
            cand = np.nonzero(ok)[0]
            ok[cand] = points_in_polygon(mx[cand], my[cand], tedges)
            return ok

        out.append(_kept_pieces(bseg, bp_s, bp_t, keep3, reverse=True))
    return np.vstack(out) if out else np.zeros((0, 4))


def chain_rings(pieces: np.ndarray, snap: float = SNAP_FT) -> list[np.ndarray]:
    """Closed rings (K, 2), first vertex repeated, walked through directed pieces end to start."""
    n = len(pieces)
    if n == 0:
        return []
    keys = np.round(pieces[:, :2] / snap).astype(np.int64)
    starts: dict[tuple[int, int], list[int]] = {}
    for i, (kx, ky) in enumerate(keys):
        starts.setdefault((int(kx), int(ky)), []).append(i)
    used = np.zeros(n, dtype=bool)

    def next_piece(x, y):
        kx, ky = int(round(x / snap)), int(round(y / snap))
        best, best_d = -1, np.inf
        for ix in (kx - 1, kx, kx + 1):
            for iy in (ky - 1, ky, ky + 1):
                for j in starts.get((ix, iy), ()):
                    if not used[j]:
                        d = (pieces[j, 0] - x) ** 2 + (pieces[j, 1] - y) ** 2
                        if d < best_d:
                            best, best_d = j, d
        return best if best_d <= (2 * snap) ** 2 else -1

    rings = []
    for i in range(n):
        if used[i]:
            continue
        used[i] = True
        pts = [pieces[i, :2], pieces[i, 2:]]
        cur = i
        while True:
            j = next_piece(pieces[cur, 2], pieces[cur, 3])
            if j < 0:
                break
            used[j] = True
            pts.append(pieces[j, 2:])
            cur = j
        ring = np.array(pts)
        ring[-1] = ring[0]
        if len(ring) >= 4:
            rings.append(ring)
    return rings


def _signed(ring: np.ndarray) -> float:
    x, y = ring[:, 0] - ring[0, 0], ring[:, 1] - ring[0, 1]
    return 0.5 * float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))


def _contains(ring: np.ndarray, px: float, py: float) -> bool:
    x0, y0, x1, y1 = ring[:-1, 0], ring[:-1, 1], ring[1:, 0], ring[1:, 1]
    straddle = (y0 > py) != (y1 > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        xs = x0 + (py - y0) * (x1 - x0) / (y1 - y0)
    return bool(np.count_nonzero(straddle & (px < xs)) % 2)


def nest(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Parts of shells (clockwise) each followed by their holes (counter-clockwise)."""
    shells, holes = [], []
    for r in rings:
        a = _signed(r)
        if abs(a) < MIN_RING_FT2:
            continue
        (shells if a > 0 else holes).append((abs(a), r))
    shells.sort(key=lambda t: t[0])
    parts = [[r[::-1]] for _, r in shells]
    for _, h in holes:
        px, py = (h[0] + h[1]) / 2.0
        home = next((k for k, (_, s) in enumerate(shells) if _contains(s, px, py)), None)
        if home is None:
            raise ValueError("a hole lies in no shell: the boundary was not closed")
        parts[home].append(h[::-1])
    return parts


def uncovered_polygons(rings, centres, radius: float, segments: int = 64, cell=None):
    """Parts of T ∩ K minus U in input coordinates, and their area in square units.

    rings: sequence of (xs, ys, is_shell); centres: (m, 2); cell: (xmin, ymin, xmax, ymax) or None.
    """
    tedges = oriented_edges(rings)
    if len(tedges) == 0:
        return [], 0.0
    centres = np.asarray(centres, dtype=float).reshape(-1, 2)
    if len(centres):
        centres = np.unique(centres, axis=0)
    if cell is not None:
        ox, oy = float(cell[0]), float(cell[1])
        box = (0.0, 0.0, float(cell[2]) - ox, float(cell[3]) - oy)
    else:
        ox, oy = float(tedges[:, [0, 2]].min()), float(tedges[:, [1, 3]].min())
        box = None
    local = tedges - np.array([ox, oy, ox, oy])
    pieces = uncovered_pieces(local, centres[:, 0] - ox, centres[:, 1] - oy, radius, segments, box)
    parts = nest(chain_rings(pieces))
    area = 0.0
    shifted = []
    for part in parts:
        area += sum(-_signed(r) for r in part)
        shifted.append([r + np.array([ox, oy]) for r in part])
    return shifted, area
