"""Exact planar areas of polygons intersected with unions of walking catchments.

The region measured is ``T ∩ K ∩ U``: a tract polygon ``T`` (any number of
parts and holes, even-odd rule), an axis-aligned grid cell ``K`` and the union
``U`` of regular polygons (the catchments) around stop positions.  Any of ``T``
and ``K`` may be absent (the whole plane).

By Green's theorem the area of a region is the sum over its positively oriented
boundary of ``(p × q) / 2`` for each boundary segment ``p → q``.  The boundary
of an intersection is made of the pieces of each operand's boundary that lie
inside all the other operands, so the work is: split every edge where it meets
the other boundaries, classify each piece by the position of its midpoint, and
add up the pieces that qualify.  No polygon is ever stitched together, holes and
concave shapes need no special case, and the result is exact up to rounding of
doubles.  Coordinates are shifted to a local origin first to keep products
small.

The kernel is called from Spark tasks (one call per tract and grid cell), with
NumPy doing the arithmetic; it holds no global state.
"""

from __future__ import annotations

import math

import numpy as np

_EPS_T = 1e-12


def catchment_shape(radius: float, segments: int):
    """Vertex offsets, outward unit normals of each edge, and apothem of the regular polygon."""
    k = np.arange(segments)
    ang = 2 * math.pi * k / segments
    verts = np.stack([radius * np.cos(ang), radius * np.sin(ang)], axis=1)
    mid = 2 * math.pi * (k + 0.5) / segments
    normals = np.stack([np.cos(mid), np.sin(mid)], axis=1)
    apothem = radius * math.cos(math.pi / segments)
    return verts, normals, apothem


def oriented_edges(rings) -> np.ndarray:
    """Edges (E, 4) of a polygon with shells counter-clockwise and holes clockwise.

    ``rings`` is a sequence of (xs, ys, is_shell).  Rings are closed if needed;
    zero-length edges are dropped.
    """
    out = []
    for xs, ys, is_shell in rings:
        pts = np.stack([np.asarray(xs, float), np.asarray(ys, float)], axis=1)
        if len(pts) < 3:
            continue
        if not np.array_equal(pts[0], pts[-1]):
            pts = np.vstack([pts, pts[:1]])
        a, b = pts[:-1], pts[1:]
        signed = 0.5 * np.sum(a[:, 0] * b[:, 1] - b[:, 0] * a[:, 1])
        if (signed < 0) == bool(is_shell):
            a, b = b[::-1], a[::-1]
        e = np.hstack([a, b])
        keep = (e[:, 0] != e[:, 2]) | (e[:, 1] != e[:, 3])
        out.append(e[keep])
    if not out:
        return np.zeros((0, 4))
    return np.vstack(out)


def signed_area(edges: np.ndarray) -> float:
    return 0.5 * float(np.sum(edges[:, 0] * edges[:, 3] - edges[:, 2] * edges[:, 1]))


def _odd_crossings(px, py, x0, y0, x1, y1) -> np.ndarray:
    """Whether a line from each point to the right meets an odd number of edges."""
    qx, qy = px[:, None], py[:, None]
    straddle = (y0 > qy) != (y1 > qy)
    with np.errstate(divide="ignore", invalid="ignore"):
        xc = x0 + (qy - y0) * (x1 - x0) / (y1 - y0)
    return np.count_nonzero(straddle & (qx < xc), axis=1) % 2 == 1


def points_in_polygon(px: np.ndarray, py: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Even-odd containment of points in the polygon given by its edges.

    Edges of large polygons are bucketed into horizontal strips so each point is
    tested only against edges that span its height.
    """
    n = len(px)
    inside = np.zeros(n, dtype=bool)
    if n == 0 or len(edges) == 0:
        return inside
    if n * len(edges) <= 4096:
        return _odd_crossings(px, py, *edges.T)
    x0, y0, x1, y1 = edges.T
    ylo, yhi = np.minimum(y0, y1), np.maximum(y0, y1)
    strips = int(min(256, max(1, math.sqrt(len(edges)))))
    lo, hi = float(py.min()), float(py.max())
    width = (hi - lo) / strips if hi > lo else 1.0
    idx = np.clip(((py - lo) / width).astype(np.int64), 0, strips - 1)
    order = np.argsort(idx, kind="stable")
    bounds = np.searchsorted(idx[order], np.arange(strips + 1))
    for s in range(strips):
        sel = order[bounds[s]:bounds[s + 1]]
        if len(sel) == 0:
            continue
        s_lo, s_hi = lo + s * width, lo + (s + 1) * width
        cand = np.nonzero((yhi >= s_lo) & (ylo <= s_hi))[0]
        if len(cand) == 0:
            continue
        for start in range(0, len(sel), 4096):
            pts = sel[start:start + 4096]
            inside[pts] = _odd_crossings(px[pts], py[pts], x0[cand], y0[cand], x1[cand], y1[cand])
    return inside


def _clip_convex(ax, ay, dx, dy, offx, offy, normals, apothem):
    """Parameter interval [t0, t1] of segments a + t*d inside convex polygons.

    Each row i is clipped against the polygon ``{p : (p - off_i) · n_k <= apothem_k}``.
    ``normals`` is (K, 2) and ``apothem`` a scalar or (K,).  Empty intervals
    have t0 >= t1.
    """
    rx, ry = ax - offx, ay - offy
    num = apothem - (rx[:, None] * normals[None, :, 0] + ry[:, None] * normals[None, :, 1])
    den = dx[:, None] * normals[None, :, 0] + dy[:, None] * normals[None, :, 1]
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = num / den
    t0 = np.max(np.where(den < 0, ratio, -np.inf), axis=1, initial=-np.inf)
    t1 = np.min(np.where(den > 0, ratio, np.inf), axis=1, initial=np.inf)
    parallel_out = np.any((den == 0) & (num < 0), axis=1)
    t0 = np.maximum(t0, 0.0)
    t1 = np.minimum(t1, 1.0)
    t1 = np.where(parallel_out, t0, t1)
    return t0, t1


def _box_halfplanes(box):
    x0, y0, x1, y1 = box
    normals = np.array([[-1.0, 0.0], [1.0, 0.0], [0.0, -1.0], [0.0, 1.0]])
    # (p - off) · n <= apothem with off = 0: -x <= -x0, x <= x1, -y <= -y0, y <= y1
    return normals, np.array([-x0, x1, -y0, y1])


def _clip_box(ax, ay, dx, dy, box):
    normals, apo = _box_halfplanes(box)
    z = np.zeros_like(ax)
    return _clip_convex(ax, ay, dx, dy, z, z, normals, apo[None, :])


def _pairs_bbox(seg_lo_x, seg_lo_y, seg_hi_x, seg_hi_y, cx, cy, reach, chunk=2_000_000):
    """Index pairs (segment, centre) whose boxes overlap (centre box = centre ± reach)."""
    ns, nc = len(seg_lo_x), len(cx)
    if ns == 0 or nc == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    step = max(1, chunk // max(ns, 1))
    out_s, out_c = [], []
    for c0 in range(0, nc, step):
        c = slice(c0, c0 + step)
        hit = (
            (seg_hi_x[:, None] >= cx[None, c] - reach)
            & (seg_lo_x[:, None] <= cx[None, c] + reach)
            & (seg_hi_y[:, None] >= cy[None, c] - reach)
            & (seg_lo_y[:, None] <= cy[None, c] + reach)
        )
        s, cc = np.nonzero(hit)
        out_s.append(s)
        out_c.append(cc + c0)
    return np.concatenate(out_s), np.concatenate(out_c)


def _segment_crossings(segs: np.ndarray, edges: np.ndarray):
    """(segment index, t) where each segment meets an edge of ``edges``."""
    if len(segs) == 0 or len(edges) == 0:
        return np.zeros(0, np.int64), np.zeros(0)
    s_lo_x = np.minimum(segs[:, 0], segs[:, 2])
    s_hi_x = np.maximum(segs[:, 0], segs[:, 2])
    s_lo_y = np.minimum(segs[:, 1], segs[:, 3])
    s_hi_y = np.maximum(segs[:, 1], segs[:, 3])
    e_lo_x = np.minimum(edges[:, 0], edges[:, 2])
    e_hi_x = np.maximum(edges[:, 0], edges[:, 2])
    e_lo_y = np.minimum(edges[:, 1], edges[:, 3])
    e_hi_y = np.maximum(edges[:, 1], edges[:, 3])
    out_s, out_t = [], []
    # Sort edges by min x so each segment only scans edges that can reach it.
    order = np.argsort(e_lo_x, kind="stable")
    e_lo_x_sorted = e_lo_x[order]
    chunk = max(1, 4_000_000 // max(len(edges), 1))
    for s0 in range(0, len(segs), chunk):
        sl = slice(s0, s0 + chunk)
        upto = np.searchsorted(e_lo_x_sorted, s_hi_x[sl].max(), side="right")
        cand = order[:upto]
        if len(cand) == 0:
            continue
        hit = (
            (e_hi_x[None, cand] >= s_lo_x[sl, None])
            & (e_lo_y[None, cand] <= s_hi_y[sl, None])
            & (e_hi_y[None, cand] >= s_lo_y[sl, None])
        )
        si, ci = np.nonzero(hit)
        if len(si) == 0:
            continue
        si = si + s0
        ei = cand[ci]
        ax, ay = segs[si, 0], segs[si, 1]
        dx, dy = segs[si, 2] - ax, segs[si, 3] - ay
        qx, qy = edges[ei, 0], edges[ei, 1]
        ex, ey = edges[ei, 2] - qx, edges[ei, 3] - qy
        den = dx * ey - dy * ex
        ok = den != 0
        with np.errstate(divide="ignore", invalid="ignore"):
            t = ((qx - ax) * ey - (qy - ay) * ex) / den
            u = ((qx - ax) * dy - (qy - ay) * dx) / den
        ok &= (t > -_EPS_T) & (t < 1 + _EPS_T) & (u > -1e-9) & (u < 1 + 1e-9)
        out_s.append(si[ok])
        out_t.append(t[ok])
    if not out_s:
        return np.zeros(0, np.int64), np.zeros(0)
    return np.concatenate(out_s), np.concatenate(out_t)


def _pieces(nseg: int, bp_seg: np.ndarray, bp_t: np.ndarray):
    """Split segments at breakpoints: (segment, t_start, t_end) of each elementary piece."""
    seg = np.concatenate([np.arange(nseg), np.arange(nseg), bp_seg.astype(np.int64)])
    t = np.concatenate([np.zeros(nseg), np.ones(nseg), np.clip(bp_t, 0.0, 1.0)])
    order = np.lexsort((t, seg))
    seg, t = seg[order], t[order]
    same = seg[1:] == seg[:-1]
    ps, s, e = seg[:-1][same], t[:-1][same], t[1:][same]
    keep = e - s > _EPS_T
    return ps[keep], s[keep], e[keep]


def _union_length(group: np.ndarray, t0: np.ndarray, t1: np.ndarray, ngroups: int) -> np.ndarray:
    """Total length of the union of intervals [t0, t1] ⊂ [0, 1] per group."""
    out = np.zeros(ngroups)
    ok = t1 > t0
    group, t0, t1 = group[ok], t0[ok], t1[ok]
    if len(group) == 0:
        return out
    s = t0 + 2.0 * group
    e = t1 + 2.0 * group
    order = np.argsort(s, kind="stable")
    s, e, g = s[order], e[order], group[order]
    run_end = np.maximum.accumulate(e)
    prev = np.concatenate([[-np.inf], run_end[:-1]])
    add = np.maximum(0.0, e - np.maximum(s, prev))
    np.add.at(out, g, add)
    return out


def _in_any_catchment(px, py, cx, cy, normals, apothem, radius, exclude=None):
    """Whether each point lies inside any catchment (optionally not counting one per point)."""
    inside = np.zeros(len(px), dtype=bool)
    if len(px) == 0 or len(cx) == 0:
        return inside
    pi, ci = _pairs_bbox(px, py, px, py, cx, cy, radius)
    if exclude is not None:
        keep = ci != exclude[pi]
        pi, ci = pi[keep], ci[keep]
    if len(pi) == 0:
        return inside
    rx, ry = px[pi] - cx[ci], py[pi] - cy[ci]
    # The edge facing the point is the one whose sector holds its direction.
    seg_count = len(normals)
    sector = np.floor(np.mod(np.arctan2(ry, rx), 2 * math.pi) / (2 * math.pi / seg_count)).astype(np.int64) % seg_count
    dist = rx * normals[sector, 0] + ry * normals[sector, 1]
    hit = dist < apothem
    inside[pi[hit]] = True
    return inside


def _covered_by_others(segs, cx, cy, apothem, chunk=1_000_000):
    """Whether both ends of each catchment edge, and so all of it, lie in the inner circle of another catchment.

    An edge ends outside the inner circle of its own catchment, so that one never counts.
    """
    covered = np.zeros(len(segs), dtype=bool)
    step, reach2 = max(1, chunk // len(cx)), (apothem * (1 - 1e-9)) ** 2
    for s0 in range(0, len(segs), step):
        ax, ay, bx, by = (c[:, None] for c in segs[s0:s0 + step].T)
        covered[s0:s0 + step] = (((ax - cx) ** 2 + (ay - cy) ** 2 < reach2) & ((bx - cx) ** 2 + (by - cy) ** 2 < reach2)).any(axis=1)
    return covered


def _contrib(segs, ps, s, e):
    """Σ (p(s) × p(e)) / 2 over pieces; for a straight segment this is (e - s) * (a × d) / 2."""
    ax, ay = segs[ps, 0], segs[ps, 1]
    dx, dy = segs[ps, 2] - ax, segs[ps, 3] - ay
    return (e - s) * (ax * dy - ay * dx) / 2.0


def _box_edges(box) -> np.ndarray:
    """The sides of a box, counter-clockwise."""
    x0, y0, x1, y1 = box
    return np.array([[x0, y0, x1, y0], [x1, y0, x1, y1], [x1, y1, x0, y1], [x0, y1, x0, y0]])


def _area_in_box(tedges, box) -> float:
    """Area of T ∩ K."""
    if tedges is None:
        return (box[2] - box[0]) * (box[3] - box[1])
    a, d = tedges[:, :2], tedges[:, 2:] - tedges[:, :2]
    k0, k1 = _clip_box(*a.T, *d.T, box)
    live = np.nonzero(k1 > k0)[0]
    sides = _box_edges(box)
    ps, s, e = _pieces(4, *_segment_crossings(sides, tedges))
    middle = sides[ps, :2] + ((s + e) / 2.0)[:, None] * (sides[ps, 2:] - sides[ps, :2])
    ok = points_in_polygon(*middle.T, tedges)
    return float(np.sum(_contrib(tedges, live, k0[live], k1[live])) + np.sum(_contrib(sides, ps[ok], s[ok], e[ok])))


def _distances(tedges, box, cx, cy):
    """Distance of each centre to the nearest and to the farthest point of the box around T ∩ K."""
    x0, y0, x1, y1 = box
    if tedges is not None:  # each vertex of a closed ring starts an edge
        (tx0, ty0), (tx1, ty1) = tedges[:, :2].min(axis=0), tedges[:, :2].max(axis=0)
        x0, y0, x1, y1 = max(x0, tx0), max(y0, ty0), min(x1, tx1), min(y1, ty1)
    left, right, below, above = cx - x0, x1 - cx, cy - y0, y1 - cy
    nearest = np.hypot(np.minimum(np.minimum(left, right), 0.0), np.minimum(np.minimum(below, above), 0.0))
    return nearest, np.hypot(np.maximum(left, right), np.maximum(below, above))


def covered_area(rings, centres, radius: float, segments: int = 64, cell=None, per_catchment: bool = False):
    """Area of T ∩ K ∩ U, or of T ∩ B_j for each catchment when ``per_catchment``.

    rings: sequence of (xs, ys, is_shell) or None for the whole plane.
    centres: (m, 2) stop positions; exact duplicates are merged.
    cell: (xmin, ymin, xmax, ymax) or None.

    In a cell, only catchments that come near the tract's part of it are looked at, and none
    where a single one holds all of that part.
    """
    centres = np.asarray(centres, dtype=float).reshape(-1, 2)
    if per_catchment:
        uniq, inverse = np.unique(centres, axis=0, return_inverse=True)
        inverse = inverse.reshape(-1)
    else:
        uniq = np.unique(centres, axis=0) if len(centres) else centres
    m = len(uniq)
    if m == 0:
        return np.zeros(len(centres)) if per_catchment else 0.0
    if per_catchment and cell is not None:
        raise ValueError("per-catchment areas are computed without a cell")

    # Local origin keeps coordinates small.
    if cell is not None:
        ox, oy = float(cell[0]), float(cell[1])
    else:
        ox, oy = float(uniq[:, 0].min()), float(uniq[:, 1].min())
    cx, cy = uniq[:, 0] - ox, uniq[:, 1] - oy
    box = None if cell is None else (0.0, 0.0, float(cell[2]) - ox, float(cell[3]) - oy)
    tedges = None
    if rings is not None:
        tedges = oriented_edges(rings)
        if len(tedges) == 0:
            return np.zeros(len(centres)) if per_catchment else 0.0
        tedges = tedges - np.array([ox, oy, ox, oy])
    verts, normals, apothem = catchment_shape(radius, segments)
    if box is not None:
        nearest, farthest = _distances(tedges, box, cx, cy)
        if (farthest < apothem * (1 - 1e-9)).any():
            return _area_in_box(tedges, box)
        near = nearest <= radius
        cx, cy, m = cx[near], cy[near], int(near.sum())
        if m == 0:
            return 0.0

    per_area = np.zeros(m)
    total = 0.0

    # 1. Tract edges inside the cell and inside the catchments.
    if tedges is not None:
        ax, ay = tedges[:, 0], tedges[:, 1]
        dx, dy = tedges[:, 2] - ax, tedges[:, 3] - ay
        if box is not None:
            k0, k1 = _clip_box(ax, ay, dx, dy, box)
        else:
            k0, k1 = np.zeros(len(ax)), np.ones(len(ax))
        live = np.nonzero(k1 > k0)[0]
        if len(live):
            lx0 = np.minimum(ax[live], ax[live] + dx[live])
            lx1 = np.maximum(ax[live], ax[live] + dx[live])
            ly0 = np.minimum(ay[live], ay[live] + dy[live])
            ly1 = np.maximum(ay[live], ay[live] + dy[live])
            pe, pc = _pairs_bbox(lx0, ly0, lx1, ly1, cx, cy, radius)
            pe = live[pe]
            if len(pe):
                b0, b1 = _clip_convex(ax[pe], ay[pe], dx[pe], dy[pe], cx[pc], cy[pc], normals, apothem)
                t0 = np.maximum(b0, k0[pe])
                t1 = np.minimum(b1, k1[pe])
                cross = ax * dy - ay * dx
                if per_catchment:
                    length = np.maximum(0.0, t1 - t0)
                    np.add.at(per_area, pc, length * cross[pe] / 2.0)
                else:
                    covered = _union_length(pe, t0, t1, len(ax))
                    total += float(np.sum(covered * cross / 2.0))

    # 2. Cell edges inside the tract and inside the catchments.
    if box is not None:
        kseg = _box_edges(box)
        kx, ky = kseg[:, 0], kseg[:, 1]
        kdx, kdy = kseg[:, 2] - kx, kseg[:, 3] - ky
        lo_x, hi_x = np.minimum(kx, kx + kdx), np.maximum(kx, kx + kdx)
        lo_y, hi_y = np.minimum(ky, ky + kdy), np.maximum(ky, ky + kdy)
        pk, pc = _pairs_bbox(lo_x, lo_y, hi_x, hi_y, cx, cy, radius)
        bp_s, bp_t = [], []
        if len(pk):
            b0, b1 = _clip_convex(kx[pk], ky[pk], kdx[pk], kdy[pk], cx[pc], cy[pc], normals, apothem)
            ok = b1 > b0
            bp_s += [pk[ok], pk[ok]]
            bp_t += [b0[ok], b1[ok]]
        if tedges is not None:
            s_idx, t_val = _segment_crossings(kseg, tedges)
            bp_s.append(s_idx)
            bp_t.append(t_val)
        ps, s, e = _pieces(4, np.concatenate(bp_s) if bp_s else np.zeros(0, np.int64),
                           np.concatenate(bp_t) if bp_t else np.zeros(0))
        mid = (s + e) / 2.0
        mx = kx[ps] + mid * kdx[ps]
        my = ky[ps] + mid * kdy[ps]
        ok = _in_any_catchment(mx, my, cx, cy, normals, apothem, radius)
        if tedges is not None:
            ok &= points_in_polygon(mx, my, tedges)
        total += float(np.sum(_contrib(kseg, ps[ok], s[ok], e[ok])))

    # 3. Catchment edges inside the cell and the tract, outside every other catchment.
    vx = cx[:, None] + verts[None, :, 0]
    vy = cy[:, None] + verts[None, :, 1]
    nx = np.roll(vx, -1, axis=1)
    ny = np.roll(vy, -1, axis=1)
    bseg = np.stack([vx.ravel(), vy.ravel(), nx.ravel(), ny.ravel()], axis=1)
    owner = np.repeat(np.arange(m), segments)
    bp_s, bp_t = [], []
    if box is not None:
        k0, k1 = _clip_box(bseg[:, 0], bseg[:, 1], bseg[:, 2] - bseg[:, 0], bseg[:, 3] - bseg[:, 1], box)
        live = np.nonzero(k1 > k0)[0]
        if m > 1:  # most edges of crowded catchments lie within others, and are no boundary of the union
            live = live[~_covered_by_others(bseg[live], cx, cy, apothem)]
        bseg, owner = bseg[live], owner[live]
        bp_s += [np.arange(len(bseg)), np.arange(len(bseg))]
        bp_t += [k0[live], k1[live]]
    sx, sy = bseg[:, 0], bseg[:, 1]
    sdx, sdy = bseg[:, 2] - sx, bseg[:, 3] - sy
    if not per_catchment and m > 1:
        lo_x, hi_x = np.minimum(sx, sx + sdx), np.maximum(sx, sx + sdx)
        lo_y, hi_y = np.minimum(sy, sy + sdy), np.maximum(sy, sy + sdy)
        pe, pc = _pairs_bbox(lo_x, lo_y, hi_x, hi_y, cx, cy, radius)
        keep = pc != owner[pe]
        pe, pc = pe[keep], pc[keep]
        if len(pe):
            b0, b1 = _clip_convex(sx[pe], sy[pe], sdx[pe], sdy[pe], cx[pc], cy[pc], normals, apothem)
            ok = b1 > b0
            bp_s += [pe[ok], pe[ok]]
            bp_t += [b0[ok], b1[ok]]
    if tedges is not None:
        s_idx, t_val = _segment_crossings(bseg, tedges)
        bp_s.append(s_idx)
        bp_t.append(t_val)
    ps, s, e = _pieces(len(bseg), np.concatenate(bp_s) if bp_s else np.zeros(0, np.int64),
                       np.concatenate(bp_t) if bp_t else np.zeros(0))
    mid = (s + e) / 2.0
    mx = sx[ps] + mid * sdx[ps]
    my = sy[ps] + mid * sdy[ps]
    ok = np.ones(len(ps), dtype=bool)
    if box is not None:
        ok &= (mx >= box[0]) & (mx <= box[2]) & (my >= box[1]) & (my <= box[3])
    if not per_catchment and m > 1:
        ok &= ~_in_any_catchment(mx, my, cx, cy, normals, apothem, radius, exclude=owner[ps])
    if tedges is not None:
        cand = np.nonzero(ok)[0]
        ok[cand] = points_in_polygon(mx[cand], my[cand], tedges)
    contrib = _contrib(bseg, ps[ok], s[ok], e[ok])
    if per_catchment:
        np.add.at(per_area, owner[ps[ok]], contrib)
        return per_area[inverse]
    return total + float(np.sum(contrib))


def polygon_area(rings) -> float:
    """Area of the polygon (shells minus holes)."""
    e = oriented_edges(rings)
    if len(e) == 0:
        return 0.0
    x0, y0 = e[0, 0], e[0, 1]
    e = e - np.array([x0, y0, x0, y0])
    return signed_area(e)


def points_on_boundary(px: np.ndarray, py: np.ndarray, edges: np.ndarray, tol: float = 1e-6) -> np.ndarray:
    """Whether each point lies on an edge (within ``tol`` feet)."""
    on = np.zeros(len(px), dtype=bool)
    if len(px) == 0 or len(edges) == 0:
        return on
    x0, y0, x1, y1 = edges.T
    lo_x, hi_x = np.minimum(x0, x1) - tol, np.maximum(x0, x1) + tol
    lo_y, hi_y = np.minimum(y0, y1) - tol, np.maximum(y0, y1) + tol
    pi, ei = _pairs_bbox(lo_x, lo_y, hi_x, hi_y, px, py, 0.0)
    if len(pi) == 0:
        return on
    # _pairs_bbox returns (segment, point) pairs here.
    ax, ay, bx, by = x0[pi], y0[pi], x1[pi], y1[pi]
    qx, qy = px[ei], py[ei]
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.clip(((qx - ax) * dx + (qy - ay) * dy) / len2, 0.0, 1.0)
    t = np.where(len2 > 0, t, 0.0)
    dist2 = (ax + t * dx - qx) ** 2 + (ay + t * dy - qy) ** 2
    on[ei[dist2 <= tol * tol]] = True
    return on


def points_in_or_on(rings, points) -> np.ndarray:
    """Containment of points in a polygon, boundary included (holes excluded)."""
    pts = np.asarray(points, dtype=float).reshape(-1, 2)
    edges = oriented_edges(rings)
    if len(pts) == 0 or len(edges) == 0:
        return np.zeros(len(pts), dtype=bool)
    ox, oy = edges[:, [0, 2]].min(), edges[:, [1, 3]].min()
    edges = edges - np.array([ox, oy, ox, oy])
    px, py = pts[:, 0] - ox, pts[:, 1] - oy
    return points_in_polygon(px, py, edges) | points_on_boundary(px, py, edges)


def segment_distances(a: np.ndarray, b: np.ndarray, reach: float) -> float:
    """Smallest distance between two sets of segments (E, 4), looking only within ``reach``.

    Returns ``inf`` when no pair of segments comes within ``reach``.
    """
    if len(a) == 0 or len(b) == 0:
        return math.inf
    best = math.inf
    b_lo_x, b_hi_x = np.minimum(b[:, 0], b[:, 2]), np.maximum(b[:, 0], b[:, 2])
    b_lo_y, b_hi_y = np.minimum(b[:, 1], b[:, 3]), np.maximum(b[:, 1], b[:, 3])
    a_lo_x, a_hi_x = np.minimum(a[:, 0], a[:, 2]), np.maximum(a[:, 0], a[:, 2])
    a_lo_y, a_hi_y = np.minimum(a[:, 1], a[:, 3]), np.maximum(a[:, 1], a[:, 3])
    chunk = max(1, 2_000_000 // len(b))
    for s0 in range(0, len(a), chunk):
        sl = slice(s0, s0 + chunk)
        near = (
            (b_lo_x[None, :] <= a_hi_x[sl, None] + reach) & (b_hi_x[None, :] >= a_lo_x[sl, None] - reach)
            & (b_lo_y[None, :] <= a_hi_y[sl, None] + reach) & (b_hi_y[None, :] >= a_lo_y[sl, None] - reach)
        )
        ia, ib = np.nonzero(near)
        if len(ia) == 0:
            continue
        best = min(best, float(_seg_seg_distance(a[s0 + ia], b[ib]).min()))
    return best


def _point_seg_dist(px, py, s):
    ax, ay, bx, by = s[:, 0], s[:, 1], s[:, 2], s[:, 3]
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.clip(((px - ax) * dx + (py - ay) * dy) / len2, 0.0, 1.0)
    t = np.where(len2 > 0, t, 0.0)
    return np.hypot(ax + t * dx - px, ay + t * dy - py)


def _seg_seg_distance(s1: np.ndarray, s2: np.ndarray) -> np.ndarray:
    """Row-wise distance between segments s1[i] and s2[i] (0 when they cross)."""
    d = np.minimum.reduce([
        _point_seg_dist(s1[:, 0], s1[:, 1], s2),
        _point_seg_dist(s1[:, 2], s1[:, 3], s2),
        _point_seg_dist(s2[:, 0], s2[:, 1], s1),
        _point_seg_dist(s2[:, 2], s2[:, 3], s1),
    ])
    ax, ay, bx, by = s1.T
    cx, cy, ex, ey = s2.T

    def orient(px, py, qx, qy, rx, ry):
        return np.sign((qx - px) * (ry - py) - (qy - py) * (rx - px))

    o1 = orient(ax, ay, bx, by, cx, cy)
    o2 = orient(ax, ay, bx, by, ex, ey)
    o3 = orient(cx, cy, ex, ey, ax, ay)
    o4 = orient(cx, cy, ex, ey, bx, by)
    crossing = (o1 * o2 < 0) & (o3 * o4 < 0)
    return np.where(crossing, 0.0, d)


def polygon_distance(rings_a, rings_b, reach: float) -> float:
    """Planar distance between two polygons (0 when they touch or overlap), looking within ``reach``."""
    ea, eb = oriented_edges(rings_a), oriented_edges(rings_b)
    if len(ea) == 0 or len(eb) == 0:
        return math.inf
    ox, oy = min(ea[:, 0].min(), eb[:, 0].min()), min(ea[:, 1].min(), eb[:, 1].min())
    shift = np.array([ox, oy, ox, oy])
    ea, eb = ea - shift, eb - shift
    # One inside the other (or overlapping): a vertex of one lies in the other.
    if points_in_polygon(ea[:1, 0], ea[:1, 1], eb)[0] or points_in_polygon(eb[:1, 0], eb[:1, 1], ea)[0]:
        return 0.0
    return segment_distances(ea, eb, reach)
