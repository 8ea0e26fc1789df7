"""Geometry as plain nested columns, measured with built-in array functions.

A polygon or multipolygon is ``array<array<array<struct<x,y>>>>``: parts, then
closed rings (shell first, then holes), then vertices.  Measures use
higher-order functions (``transform``, ``zip_with``, ``aggregate``), so they
run in the JVM next to the scan without a Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapatlas import defaults

POINT = "struct<x:double,y:double>"
GEOMETRY = f"array<array<array<{POINT}>>>"


def _sum_doubles(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def _sum_ints(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0), lambda acc, v: acc + v)


def _next_vertices(ring: Column) -> Column:
    """The ring rotated by one, so zip_with pairs every vertex with its successor."""
    return F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1))


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area, positive for counter-clockwise rings.

    Coordinates are taken relative to the ring's first vertex, which keeps the
    products small and the sum accurate for state-plane coordinates.
    """
    x0 = ring[0]["x"]
    y0 = ring[0]["y"]
    cross = F.zip_with(
        ring,
        _next_vertices(ring),
        lambda a, b: (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0),
    )
    return _sum_doubles(cross) / 2.0


def polygon_area(g: Column) -> Column:
    """Planar area of all parts, holes subtracted, whatever the ring orientation."""
    part_areas = F.transform(
        g,
        lambda part: _sum_doubles(
            F.transform(
                part,
                lambda ring, i: F.when(i == 0, F.abs(ring_signed_area(ring))).otherwise(-F.abs(ring_signed_area(ring))),
            )
        ),
    )
    return _sum_doubles(part_areas)


def part_count(g: Column) -> Column:
    return F.size(g)


def ring_count(g: Column) -> Column:
    return _sum_ints(F.transform(g, lambda part: F.size(part)))


def vertex_count(g: Column) -> Column:
    return _sum_ints(F.transform(g, lambda part: _sum_ints(F.transform(part, lambda ring: F.size(ring)))))


def all_vertices(g: Column) -> Column:
    return F.flatten(F.flatten(g))


def bbox(g: Column) -> tuple[Column, Column, Column, Column]:
    """min_x, min_y, max_x, max_y over every vertex."""
    v = all_vertices(g)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


def centroid(g: Column) -> Column:
    """Area-weighted centroid of all parts with holes subtracted, as struct<x,y>.

    NULL when the area is zero.  Moments are taken relative to the first vertex
    of the geometry for accuracy.
    """
    x0 = g[0][0][0]["x"]
    y0 = g[0][0][0]["y"]

    def ring_terms(ring: Column, i: Column) -> Column:
        nxt = _next_vertices(ring)
        terms = F.zip_with(
            ring,
            nxt,
            lambda a, b: F.struct(
                ((a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0)).alias("c"),
                ((a["x"] - x0) + (b["x"] - x0)).alias("sx"),
                ((a["y"] - y0) + (b["y"] - y0)).alias("sy"),
            ),
        )
        area2 = _sum_doubles(F.transform(terms, lambda t: t["c"]))
        mx = _sum_doubles(F.transform(terms, lambda t: t["c"] * t["sx"]))
        my = _sum_doubles(F.transform(terms, lambda t: t["c"] * t["sy"]))
        # Shells count positive, holes negative, whatever the stored orientation.
        sign = F.when(area2 >= 0, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        return F.struct((area2 * sign).alias("a2"), (mx * sign).alias("mx"), (my * sign).alias("my"))

    rings = F.flatten(F.transform(g, lambda part: F.transform(part, ring_terms)))
    a2 = _sum_doubles(F.transform(rings, lambda r: r["a2"]))
    mx = _sum_doubles(F.transform(rings, lambda r: r["mx"]))
    my = _sum_doubles(F.transform(rings, lambda r: r["my"]))
    return F.when(
        a2 != 0,
        F.struct((F.lit(0.0) + x0 + mx / (3.0 * a2)).alias("x"), (F.lit(0.0) + y0 + my / (3.0 * a2)).alias("y")),
    )


def regular_polygon(x: Column, y: Column, radius: float = defaults.BUFFER_RADIUS_FT,
                    segments: int = defaults.BUFFER_SEGMENTS) -> Column:
    """Closed ring of the regular ``segments``-gon of circumradius ``radius`` around (x, y).

    Vertex k sits at angle k * 360/segments degrees from due east, counter-clockwise;
    the first vertex is repeated at the end.
    """
    offsets = [(radius * math.cos(2 * math.pi * k / segments), radius * math.sin(2 * math.pi * k / segments))
               for k in range(segments)]
    offsets.append(offsets[0])
    verts = [F.struct((x + F.lit(dx)).alias("x"), (y + F.lit(dy)).alias("y")) for dx, dy in offsets]
    return F.array(F.array(F.array(*verts)))
