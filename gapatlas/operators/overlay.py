"""Overlay jobs between tracts, stop points and catchments.

All of them pair objects through a grid-cell equi-join, then do the exact geometry in a
vectorized Python task per row.  A row holds what one tract has near one cell, and that cell's
stops, so no row grows with a tract.  Only stop centres travel; catchment polygons are rebuilt
inside the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapatlas import defaults
from gapatlas.functions.geometry import bbox
from gapatlas.functions.numeric import round_half_even
from gapatlas.operators import area_kernel
from gapatlas.operators.grid import (
    CELL_FT,
    by_cell,
    cell_box,
    cells_over,
    placed,
    points_of_batch,
    rings_of_batch,
    stops_of_cells,
    tract_pieces,
)
from gapatlas.session import python_tasks_ready
from gapatlas.sources.geo_io import require_same_srid

#: Cells for the area of the union: small enough for one catchment to cover many of them.
UNION_CELL_FT = 2640.0


def tracts_near(tracts: DataFrame, stops: DataFrame, reach: float, size: float = CELL_FT) -> DataFrame:
    """GEOID of the tracts whose box lies within ``reach`` of a stop along both axes."""
    r, (x0, y0, x1, y1) = F.lit(reach), bbox(F.col("geometry"))
    boxes = tracts.select("GEOID", x0.alias("min_x"), y0.alias("min_y"), x1.alias("max_x"), y1.alias("max_y"))
    boxes = boxes.withColumn("cell", F.explode(cells_over(F.col("min_x") - r, F.col("min_y") - r, F.col("max_x") + r, F.col("max_y") + r, size)))
    points = placed(stops).select("x", "y", cells_over(F.col("x"), F.col("y"), F.col("x"), F.col("y"), size)[0].alias("cell")).distinct()
    near = F.col("x").between(F.col("min_x") - r, F.col("max_x") + r) & F.col("y").between(F.col("min_y") - r, F.col("max_y") + r)
    return boxes.join(points, "cell").where(near).select("GEOID").distinct()


def _with_home_stops(tracts: DataFrame, stops: DataFrame, reach: float) -> DataFrame:
    """What each tract has within ``reach`` of a cell, and the stops that lie in the cell.

    Each stop is in one cell only, and all of its catchment is within reach.
    """
    require_same_srid(tracts, stops)
    homes = stops_of_cells(stops, 0.0, ("x", "y", "feed", "stop_id"))
    return by_cell(tract_pieces(tracts, CELL_FT, pad=reach)).join(by_cell(homes), ["ix", "iy"])


def tract_stop_overlaps(tracts: DataFrame, stops: DataFrame, radius: float = defaults.BUFFER_RADIUS_FT,
                        segments: int = defaults.BUFFER_SEGMENTS) -> DataFrame:
    """(GEOID, feed, stop_id, overlap_ft2): area shared by each tract and each nearby catchment (unrounded)."""

    def run(batches):
        for batch in batches:
            areas = [np.atleast_1d(area_kernel.covered_area(rings, centres, radius, segments, per_catchment=True))
                     for rings, centres in zip(rings_of_batch(batch), points_of_batch(batch), strict=True)]
            rows = pa.array(np.repeat(np.arange(len(areas)), [len(a) for a in areas]))
            stop = batch.column("centres").flatten()
            yield pa.RecordBatch.from_arrays(
                [batch.column("GEOID").take(rows), stop.field("feed"), stop.field("stop_id"), pa.array(np.concatenate([np.empty(0), *areas]))],
                names=["GEOID", "feed", "stop_id", "overlap_ft2"])

    found = _with_home_stops(tracts, stops, radius).mapInArrow(run, "GEOID string, feed string, stop_id string, overlap_ft2 double")
    return found.where("overlap_ft2 != 0")


def catchment_households(tracts: DataFrame, stops: DataFrame, radius: float = defaults.BUFFER_RADIUS_FT,
                         segments: int = defaults.BUFFER_SEGMENTS) -> DataFrame:
    """Households within each stop's catchment, spread evenly over each tract's area."""
    ov = tract_stop_overlaps(tracts, stops, radius, segments)
    t = tracts.select("GEOID", "total_households", "zero_veh_households", "area_ft2")
    share = F.when(F.col("area_ft2") > 0, F.col("overlap_ft2") / F.col("area_ft2")).otherwise(F.lit(0.0))
    per = ov.join(t, "GEOID").select(
        "feed", "stop_id",
        (F.coalesce(F.col("total_households").cast("double"), F.lit(0.0)) * share).alias("h"),
        (F.coalesce(F.col("zero_veh_households").cast("double"), F.lit(0.0)) * share).alias("z"),
    )
    sums = per.groupBy("feed", "stop_id").agg(F.sum("h").alias("households"), F.sum("z").alias("zero_veh_households"))
    return stops.select("feed", "stop_id").join(sums, ["feed", "stop_id"], "left").select(
        "feed", "stop_id", F.coalesce("households", F.lit(0.0)).alias("households"),
        F.coalesce("zero_veh_households", F.lit(0.0)).alias("zero_veh_households"),
    )


def stops_in_tracts(tracts: DataFrame, stops: DataFrame) -> DataFrame:
    """(GEOID, frequent_stops): stops inside or on the boundary of each tract, zero included."""

    def run(batches):
        for batch in batches:
            counts = [len(centres) if rings is None else int(area_kernel.points_in_or_on(rings, centres).sum())
                      for rings, centres in zip(rings_of_batch(batch), points_of_batch(batch), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("GEOID"), pa.array(counts, pa.int64())], names=["GEOID", "n"])

    counted = _with_home_stops(tracts, stops, 0.0).mapInArrow(run, "GEOID string, n long").groupBy("GEOID").agg(F.sum("n").alias("n"))
    return tracts.select("GEOID").join(counted, "GEOID", "left").select(
        "GEOID", F.coalesce("n", F.lit(0)).cast("bigint").alias("frequent_stops")
    )


def union_area(stops: DataFrame, radius: float = defaults.BUFFER_RADIUS_FT, segments: int = defaults.BUFFER_SEGMENTS,
               size: float = UNION_CELL_FT) -> DataFrame:
    """One row: number of catchments and the area of their union in square miles (4 decimals).

    The union is measured cell by cell, as areas of disjoint cells add up. Where one catchment
    covers a whole cell, the cell's area counts and no geometry is worked out.
    """
    r, inner = F.lit(radius), radius * np.cos(np.pi / segments)
    rows = placed(stops).select("x", "y").distinct().select(
        "x", "y", F.explode(cells_over(F.col("x") - r, F.col("y") - r, F.col("x") + r, F.col("y") + r, size)).alias("cell"))
    x0, y0, x1, y1 = cell_box(F.col("cell.ix"), F.col("cell.iy"), size)
    farthest = F.hypot(F.greatest(F.col("x") - x0, x1 - F.col("x")), F.greatest(F.col("y") - y0, y1 - F.col("y")))
    centre = F.when(farthest > inner, F.struct("x", "y"))
    cells = rows.groupBy("cell.ix", "cell.iy").agg(F.min(farthest).alias("farthest"), F.collect_list(centre).alias("centres"))
    whole = F.col("farthest") <= inner

    def run(batches):
        for batch in batches:
            cells = zip(batch.column("ix").to_numpy(), batch.column("iy").to_numpy(), points_of_batch(batch), strict=True)
            areas = [area_kernel.covered_area(None, centres, radius, segments, cell=cell_box(ix, iy, size)) for ix, iy, centres in cells]
            yield pa.RecordBatch.from_arrays([pa.array(areas, pa.float64())], names=["a"])

    python_tasks_ready(stops.sparkSession)
    measured = by_cell(cells.where(~whole).select("ix", "iy", "centres")).mapInArrow(run, "a double")
    covered = measured.unionAll(cells.where(whole).select(F.lit(size * size))).agg(F.sum("a").alias("a"))
    n = stops.agg(F.count(F.lit(1)).alias("stops")).withColumn("_k", F.lit(1))
    return n.join(covered.withColumn("_k", F.lit(1)), "_k", "left").select(
        "stops", round_half_even(F.coalesce(F.col("a"), F.lit(0.0)) / defaults.SQFT_PER_SQMI, 4).alias("covered_sqmi")
    )
