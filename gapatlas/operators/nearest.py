"""Nearest frequent stop to each tract centre, by a multi-resolution grid search.

At each level, a tract looks at the 3×3 block of cells around its centre.  When the nearest stop
there is within one cell side, no stop outside the block can be closer, so the answer is exact;
other tracts move to the next level with cells four times wider.  Dense areas finish at the first
level and only remote tracts reach the coarse ones.

A coarse cell may hold a whole network, so a tract first meets one stop of each fine cell.  The
nearest of these bounds the distance, and only the stops of fine cells within it are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapatlas import storage
from gapatlas.functions import geometry as geo
from gapatlas.sources.geo_io import require_same_srid

FINE_CELL_FT = 5280.0
GROWTH = 4


def _gap(at: Column, cell: Column) -> Column:
    """How far a coordinate lies from a fine cell's extent; 0 within it."""
    return F.greatest(cell * FINE_CELL_FT - at, at - (cell + 1) * FINE_CELL_FT, F.lit(0.0))


def nearest_stop(tracts: DataFrame, stops: DataFrame) -> DataFrame:
    """(GEOID, distance_ft, nearest_feed, nearest_stop_id); ties go to the smallest (feed, stop_id).

    Tracts without a centre get NULLs, and so do all if no stop has a position.
    """
    require_same_srid(tracts, stops)
    centre = geo.centroid(F.col("geometry"))
    pending = storage.stage_table(tracts.select("GEOID", centre.alias("c")).where("c IS NOT NULL").select(
        "GEOID", F.col("c.x").alias("tx"), F.col("c.y").alias("ty")), "tract-centres")
    fine = [F.floor(F.col(c) / FINE_CELL_FT).cast("long").alias(f"f{c}") for c in "xy"]
    points = storage.stage_table(stops.where("x IS NOT NULL AND y IS NOT NULL").select("feed", "stop_id", "x", "y", *fine), "stop-points")
    cells = storage.stage_table(points.groupBy("fx", "fy").agg(F.min(F.struct("x", "y")).alias("one")), "stop-cells")
    block = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    found, wider = [], 1
    while not cells.isEmpty() and not pending.isEmpty():
        size = FINE_CELL_FT * wider
        around = pending.withColumn("o", F.explode(block)).select("GEOID", "tx", "ty", *[
            (F.floor(F.col(f"t{c}") / size).cast("long") + F.col(f"o.d{c}")).alias(f"c{c}") for c in "xy"])
        coarse = cells.select("fx", "fy", "one", *[F.floor(F.col(f"f{c}") / wider).cast("long").alias(f"c{c}") for c in "xy"])
        seen = around.join(coarse, ["cx", "cy"]).select(
            "GEOID", "tx", "ty", "fx", "fy", F.hypot(_gap(F.col("tx"), F.col("fx")), _gap(F.col("ty"), F.col("fy"))).alias("least"),
            F.min(F.hypot(F.col("one.x") - F.col("tx"), F.col("one.y") - F.col("ty"))).over(Window.partitionBy("GEOID")).alias("bound"))
        best = seen.where("least <= bound + 1e-6").join(points, ["fx", "fy"]).groupBy("GEOID").agg(F.min(F.struct(
            F.hypot(F.col("x") - F.col("tx"), F.col("y") - F.col("ty")).alias("d"), "feed", "stop_id")).alias("m"))
        # One written table per level: every pending tract with its best candidate and whether it is final.
        level = storage.stage_table(pending.join(best, "GEOID", "left").withColumn(
            "resolved", F.coalesce(F.col("m.d") <= F.lit(size), F.lit(False))), "nearest-level")
        found.append(level.where("resolved").select("GEOID", "m"))
        pending, wider = level.where("NOT resolved").select("GEOID", "tx", "ty"), wider * GROWTH
    none = tracts.sparkSession.createDataFrame([], "GEOID string, m struct<d:double,feed:string,stop_id:string>")
    return tracts.select("GEOID").join(reduce(DataFrame.unionByName, found, none), "GEOID", "left").select(
        "GEOID", F.col("m.d").alias("distance_ft"), F.col("m.feed").alias("nearest_feed"), F.col("m.stop_id").alias("nearest_stop_id"))
