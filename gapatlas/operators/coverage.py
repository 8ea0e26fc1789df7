"""Transit-desert measure: the part of each tract beyond walking distance of frequent stops.

Each tract is cut along grid cells where it is read, and each cell's stops are gathered in one
list; an equi-join on the cell brings them together (a bare distance predicate would be a
nested-loop join).  Only stop centres travel, never catchment polygons, and a tract's boundary
travels once.  Each (tract, cell) unit then goes through the exact area kernel in a vectorized
Python task (``mapInArrow``), so the work per row is bounded by the cell however large a tract or
however dense a downtown is.  The covered areas are summed per tract (a small aggregate), and
tracts that no catchment reaches keep their whole area: the join back to the tract table is a
left join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapatlas import defaults
from gapatlas.functions.arrow_geometry import GEOMETRY, geometry_array
from gapatlas.functions.numeric import round_half_even
from gapatlas.operators import area_kernel, difference_kernel
from gapatlas.operators.grid import CELL_FT, by_cell, cell_box, points_of_batch, rings_of_batch, stops_of_cells, tract_pieces
from gapatlas.sources.geo_io import require_same_srid

# Uncovered areas below this many square feet are rounding noise of a fully covered tract.
AREA_TOLERANCE_FT2 = 1e-3


def units(tracts: DataFrame, stops: DataFrame, radius: float, size: float, how: str = "inner") -> DataFrame:
    """GEOID, ix, iy, rings and centres for every cell that a tract reaches, and by default a catchment too."""
    require_same_srid(tracts, stops)
    return by_cell(tract_pieces(tracts, size)).join(by_cell(stops_of_cells(stops, radius, size=size)), ["ix", "iy"], how)


def _units_of_batch(batch: pa.RecordBatch, size: float):
    """Per row the tract's rings, the stops' positions and the cell's box."""
    cells = zip(batch.column("ix").to_numpy(), batch.column("iy").to_numpy(), strict=True)
    return zip(rings_of_batch(batch), points_of_batch(batch), [cell_box(ix, iy, size) for ix, iy in cells], strict=True)


def covered_at_radii(tracts: DataFrame, stops: DataFrame, radii: tuple[float, ...], segments: int = defaults.BUFFER_SEGMENTS,
                     cell_ft: float = CELL_FT) -> DataFrame:
    """(GEOID, radius, covered_ft2): area of each tract within any catchment of each radius.

    Tracts and stops meet once, at the largest radius; tracts that no such catchment reaches have no rows.
    """
    def run(batches):
        for batch in batches:
            areas = [area_kernel.covered_area(rings, centres, radius, segments, cell=box)
                     for rings, centres, box in _units_of_batch(batch, cell_ft) for radius in radii]
            tract = batch.column("GEOID").take(pa.array(np.repeat(np.arange(batch.num_rows), len(radii))))
            yield pa.RecordBatch.from_arrays([tract, pa.array([*radii] * batch.num_rows, pa.float64()), pa.array(areas, pa.float64())],
                                             names=["GEOID", "radius", "covered_ft2"])

    covered = units(tracts, stops, max(radii), cell_ft).mapInArrow(run, "GEOID string, radius double, covered_ft2 double")
    return covered.groupBy("GEOID", "radius").agg(F.sum("covered_ft2").alias("covered_ft2"))


def desert_measures(area_ft2: Column, covered_ft2: Column, area_sqmi: Column) -> tuple[Column, Column, Column]:
    """(unrounded desert ft², desert_area_sqmi, pct_desert_area) from tract area and covered area."""
    raw = F.greatest(area_ft2 - F.coalesce(covered_ft2, F.lit(0.0)), F.lit(0.0))
    raw = F.when(raw < F.lit(AREA_TOLERANCE_FT2), F.lit(0.0)).otherwise(raw)
    desert_sqmi = round_half_even(raw / defaults.SQFT_PER_SQMI, 4)
    pct = round_half_even(desert_sqmi / area_sqmi * 100.0, 2)
    pct = F.when((area_sqmi == 0) | area_sqmi.isNull(), F.lit(None).cast("double")).when(pct > 100.0, F.lit(100.0)).otherwise(pct)
    return raw, desert_sqmi, pct


def tract_coverage(tracts: DataFrame, stops: DataFrame, radius: float = defaults.BUFFER_RADIUS_FT,
                   segments: int = defaults.BUFFER_SEGMENTS, cell_ft: float = CELL_FT) -> DataFrame:
    """Every tract with desert_ft2, desert_area_sqmi and pct_desert_area; other columns pass through.

    ``tracts`` carries projected ``geometry``, ``area_ft2`` and ``area_sqmi``;
    ``stops`` carries projected ``x`` and ``y`` in the same system.
    """
    covered = covered_at_radii(tracts, stops, (float(radius),), segments, cell_ft).drop("radius")
    joined = tracts.join(covered, "GEOID", "left")
    raw, sqmi, pct = desert_measures(F.col("area_ft2"), F.col("covered_ft2"), F.col("area_sqmi"))
    return joined.withColumn("desert_ft2", raw).withColumn("desert_area_sqmi", sqmi).withColumn(
        "pct_desert_area", pct
    ).drop("covered_ft2")


# ---------------------------------------------------------------- uncovered polygons


def _square(box: tuple[float, float, float, float]) -> np.ndarray:
    """The box as a closed ring, clockwise like all shells."""
    x0, y0, x1, y1 = box
    return np.array([[x0, y0], [x0, y1], [x1, y1], [x1, y0], [x0, y0]])


def _uncovered(rings, centres, box, radius: float, segments: int) -> tuple[list, float]:
    """Parts of what a tract has in a cell beyond all catchments, and their area."""
    if rings is None and not len(centres):
        return [[_square(box)]], (box[2] - box[0]) * (box[3] - box[1])
    if rings is None:
        wider = _square((box[0] - 1, box[1] - 1, box[2] + 1, box[3] + 1))
        rings = [(wider[:, 0], wider[:, 1], True)]
    return difference_kernel.uncovered_polygons(rings, centres, radius, segments, cell=box)


def _uncovered_units(radius: float, segments: int, size: float):
    schema = pa.schema([("GEOID", pa.string()), ("ix", pa.int64()), ("iy", pa.int64()), ("geometry", GEOMETRY), ("area_ft2", pa.float64())])

    def run(batches):
        for batch in batches:
            found = [_uncovered(rings, centres, box, radius, segments) for rings, centres, box in _units_of_batch(batch, size)]
            keep = [r for r, (parts, area) in enumerate(found) if parts and area >= AREA_TOLERANCE_FT2]
            kept = batch.select(["GEOID", "ix", "iy"]).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, geometry_array([found[r][0] for r in keep]), pa.array([found[r][1] for r in keep], pa.float64())], schema=schema)

    return run


def uncovered_parts(tracts: DataFrame, stops: DataFrame, radius: float = defaults.BUFFER_RADIUS_FT,
                    segments: int = defaults.BUFFER_SEGMENTS, cell_ft: float = CELL_FT) -> DataFrame:
    """(GEOID, ix, iy, geometry, area_ft2): the part of each tract in each grid cell beyond every catchment.

    The difference is cut along grid cells so that each task works on a
    bounded piece; the pieces of one tract together are the tract minus the
    union of catchments, and their areas add up to its desert area.  Cells
    where nothing is left produce no row, and cells that a tract fills and no
    catchment reaches are squares.
    """
    every = units(tracts, stops, radius, cell_ft, "left").withColumn(
        "centres", F.coalesce("centres", F.array().cast("array<struct<x:double,y:double>>")))
    return every.mapInArrow(
        _uncovered_units(radius, segments, cell_ft),
        "GEOID string, ix bigint, iy bigint, geometry array<array<array<struct<x:double,y:double>>>>, area_ft2 double",
    )
