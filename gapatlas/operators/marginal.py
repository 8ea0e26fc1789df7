"""What a group of stops adds on its own: area and households that no other catchment holds.

Each grid cell is measured once with the group's catchments and once without. Areas of different
cells and tracts add up, so groups of any number and extent are judged in one pass, each alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapatlas import defaults
from gapatlas.operators import area_kernel
from gapatlas.operators.grid import CELL_FT, by_cell, cell_box, points_of_batch, rings_of_batch, stops_of_cells, tract_pieces
from gapatlas.sources.geo_io import require_same_srid

#: Gains below this many square feet are rounding noise.
NOISE_FT2 = 1e-3


def _added(rings, own: np.ndarray, others: np.ndarray, box, radius: float, segments: int) -> float:
    """Area within the box and the rings that own catchments cover and no others do."""
    low, high = own.min(axis=0) - radius, own.max(axis=0) + radius
    box = (max(box[0], low[0]), max(box[1], low[1]), min(box[2], high[0]), min(box[3], high[1]))
    if box[0] >= box[2] or box[1] >= box[3]:
        return 0.0
    reach = (others > np.array(box[:2]) - radius) & (others < np.array(box[2:]) + radius)
    others = others[reach.all(axis=1)]
    both = area_kernel.covered_area(rings, np.concatenate([own, others]), radius, segments, cell=box)
    return both - area_kernel.covered_area(rings, others, radius, segments, cell=box)


def added_by_groups(tracts: DataFrame, stops: DataFrame, groups: DataFrame, keys: tuple[str, ...], among_groups: bool,
                    radius: float = defaults.BUFFER_RADIUS_FT, segments: int = defaults.BUFFER_SEGMENTS) -> DataFrame:
    """``keys``, ``added_ft2`` and ``added_zero_veh`` for each group of stops that adds anything.

    ``groups`` has x, y and the ``keys`` of each stop's group. A group's stops are compared with ``stops`` and,
    if ``among_groups``, with those of all other groups. Households without a vehicle are spread evenly
    over their tract; unknown or negative numbers and tracts without area count as none. The area
    counts outside all tracts too. Stops without a position add nothing.
    """
    require_same_srid(tracts, stops, groups)
    owned = stops_of_cells(groups, radius, ("x", "y", *keys)).withColumnRenamed("centres", "owned")
    cells = by_cell(owned).join(by_cell(stops_of_cells(stops, radius)), ["ix", "iy"], "left")
    # Without a density, a row measures the whole cell, whatever tracts it has.
    density = F.when((F.col("zero_veh_households") > 0) & (F.col("area_ft2") > 0), F.col("zero_veh_households") / F.col("area_ft2"))
    pieces = tract_pieces(tracts.withColumn("density", density).where("density > 0"), keep=("density",)).drop("GEOID")
    whole = owned.select("ix", "iy", F.lit(None).cast("double").alias("density"), F.lit(None).cast(pieces.schema["rings"].dataType).alias("rings"))
    work = by_cell(pieces.unionByName(whole)).join(cells, ["ix", "iy"]).withColumn(
        "centres", F.coalesce("centres", F.array().cast("array<struct<x:double,y:double>>")))
    schema = StructType([groups.schema[k] for k in keys]).add("added_ft2", "double").add("added_zero_veh", "double")

    def run(batches):
        for batch in batches:
            offsets, stop = batch.column("owned").offsets.to_numpy(), batch.column("owned").values
            owners = list(zip(*(stop.field(k).to_pylist() for k in keys), strict=True))
            found = []
            rows = zip(rings_of_batch(batch), points_of_batch(batch), points_of_batch(batch, "owned"), batch.column("density").to_pylist(),
                       batch.column("ix").to_numpy(), batch.column("iy").to_numpy(), strict=True)
            for r, (rings, centres, own, per_ft2, ix, iy) in enumerate(rows):
                members: dict[tuple, list[int]] = {}
                for i, owner in enumerate(owners[offsets[r]:offsets[r + 1]]):
                    members.setdefault(owner, []).append(i)
                for owner, at in members.items():
                    others = np.concatenate([centres, np.delete(own, at, axis=0)]) if among_groups else centres
                    area = _added(rings, own[at], others, cell_box(ix, iy, CELL_FT), radius, segments)
                    if area > NOISE_FT2:
                        found.append((*owner, area, 0.0) if per_ft2 is None else (*owner, 0.0, area * per_ft2))
            columns = list(zip(*found, strict=True)) or [()] * len(schema)
            types = [stop.field(k).type for k in keys] + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

    return work.mapInArrow(run, schema).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("added_ft2", "added_zero_veh")])


def route_withdrawal_impact(tracts: DataFrame, stops: DataFrame, route_headways: DataFrame, limit_min: float = defaults.FREQUENT_MINUTES,
                            radius: float = defaults.BUFFER_RADIUS_FT, segments: int = defaults.BUFFER_SEGMENTS) -> DataFrame:
    """What each route of ``route_headways`` is worth: stops_lost, lost_sqmi and lost_zero_veh if it alone were withdrawn.

    A frequent stop is lost with a route if that is the only one to make it frequent. ``stops`` has the
    frequent stops with feed, stop_id, x and y.
    """
    frequent = route_headways.where(F.col("min_headway_min") <= limit_min).groupBy("feed", "stop_id").agg(
        F.count("*").alias("n"), F.min("route_id").alias("route_id"))
    judged = stops.select("feed", "stop_id", "x", "y").join(frequent, ["feed", "stop_id"])
    lost = judged.where("n = 1")
    added = added_by_groups(tracts, judged.where("n > 1"), lost, ("feed", "route_id"), True, radius, segments)
    routes = route_headways.select("feed", "route_id").distinct()
    counted = lost.groupBy("feed", "route_id").agg(F.count("*").alias("stops_lost"))
    return routes.join(counted, ["feed", "route_id"], "left").join(added, ["feed", "route_id"], "left").select(
        "feed", "route_id", F.coalesce("stops_lost", F.lit(0)).cast("bigint").alias("stops_lost"),
        (F.coalesce("added_ft2", F.lit(0.0)) / defaults.SQFT_PER_SQMI).alias("lost_sqmi"),
        F.coalesce("added_zero_veh", F.lit(0.0)).alias("lost_zero_veh"))


def stop_upgrade_gain(tracts: DataFrame, frequent: DataFrame, candidates: DataFrame, radius: float = defaults.BUFFER_RADIUS_FT,
                      segments: int = defaults.BUFFER_SEGMENTS) -> DataFrame:
    """gained_sqmi and gained_zero_veh for each candidate (feed, stop_id, x, y) if it alone became frequent as well.

    Both are 0 where frequent stops cover the catchment already, and NULL without a position.
    """
    added = added_by_groups(tracts, frequent, candidates, ("feed", "stop_id"), False, radius, segments)

    def known(value: Column) -> Column:
        return F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), F.coalesce(value, F.lit(0.0)))

    return candidates.join(added, ["feed", "stop_id"], "left").select(
        "feed", "stop_id", known(F.col("added_ft2") / defaults.SQFT_PER_SQMI).alias("gained_sqmi"),
        known(F.col("added_zero_veh")).alias("gained_zero_veh"))
