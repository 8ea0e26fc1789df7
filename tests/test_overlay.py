"""Overlapping catchments with areas in closed form, and tables in different coordinate systems."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from gapatlas.functions.projection import CA_ZONE5_FT
from gapatlas.operators import coverage, marginal, nearest, overlay, report

SQUARE_MILE = 5280.0 ** 2
TRACT = "GEOID string, geometry array<array<array<struct<x:double,y:double>>>>, area_ft2 double, area_sqmi double, zero_veh_households bigint"


def tracts(spark, *boxes):
    rows = []
    for i, (x0, y0, x1, y1) in enumerate(boxes):
        ring = [{"x": x, "y": y} for x, y in [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]]
        rows.append((str(i), [[ring]], (x1 - x0) * (y1 - y0), (x1 - x0) * (y1 - y0) / SQUARE_MILE, 10))
    return spark.createDataFrame(rows, TRACT)


def stops(spark, *points):
    return spark.createDataFrame([("f", str(i), *p) for i, p in enumerate(points)], "feed string, stop_id string, x double, y double")


@pytest.mark.parametrize("radius", [1000.0, 9000.0])
def test_two_overlapping_catchments(spark, radius):
    """With four segments a catchment is a square on its corner, of area 2 * r ** 2. Two whose centres are r / 2
    apart share a smaller such square, with 3 / 4 of r."""
    pair = stops(spark, (50.0, 20.0), (50.0 + radius / 2, 20.0), (None, None))
    union = (4 - 2 * 0.75 ** 2) * radius ** 2
    assert rows_of(overlay.union_area(pair, radius, 4)) == [(3, round(union / SQUARE_MILE, 4))]
    # Two tracts that meet within the catchments share them out.
    land = tracts(spark, (-30000.0, -30000.0, 50.0, 30000.0), (50.0, -30000.0, 30000.0, 30000.0))
    shared = {(r.GEOID, r.stop_id): r.overlap_ft2 for r in overlay.tract_stop_overlaps(land, pair, radius, 4).collect()}
    assert shared == pytest.approx({("0", "0"): radius ** 2, ("1", "0"): radius ** 2, ("0", "1"): radius ** 2 / 4, ("1", "1"): 1.75 * radius ** 2})
    covered = {r.GEOID: r.covered_ft2 for r in coverage.covered_at_radii(land, pair, (radius,), 4).collect()}
    assert sum(covered.values()) == pytest.approx(union)
    left = coverage.uncovered_parts(land, pair, radius, 4).groupBy("GEOID").agg(F.sum("area_ft2").alias("left")).collect()
    assert {r.GEOID: r.left for r in left} == pytest.approx({g: 6e4 * (30050 if g == "0" else 29950) - c for g, c in covered.items()})


def test_boundary_that_crosses_itself(spark):
    """A bow tie encloses both its halves, whichever way they run."""
    ring = [{"x": x, "y": y} for x, y in [(0.0, 0.0), (4000.0, 4000.0), (4000.0, 0.0), (0.0, 4000.0), (0.0, 0.0)]]
    tie = spark.createDataFrame([("tie", [[ring]], 8e6, 8e6 / SQUARE_MILE, 1)], TRACT)
    [row] = coverage.covered_at_radii(tie, stops(spark, (2000.0, 2000.0)), (20000.0,), 4).collect()
    assert row.covered_ft2 == pytest.approx(8e6)


@pytest.mark.parametrize("corners, area", [
    ([(0.0, 0.0), (4000.0, 4000.0), (4000.0, 4000.0), (4000.0, 0.0), (0.0, 4000.0)], 8e6),
    ([(0.0, 0.0), (2000.0, 2000.0), (1000.0, 1000.0), (3000.0, 3000.0)], 0.0),
])
def test_crossing_boundary_with_a_repeated_corner_or_nothing_inside(spark, corners, area):
    ring = [{"x": x, "y": y} for x, y in [*corners, corners[0]]]
    land = spark.createDataFrame([("t", [[ring]], area, area / SQUARE_MILE, 1)], TRACT)
    covered = coverage.covered_at_radii(land, stops(spark, (2000.0, 2000.0)), (20000.0,), 4).collect()
    assert sum(r.covered_ft2 for r in covered) == pytest.approx(area, abs=1e-3)
    left = coverage.uncovered_parts(land, stops(spark, (90000.0, 0.0)), 1000.0, 4).collect()
    assert sum(r.area_ft2 for r in left) == pytest.approx(area, abs=1e-3)


def test_each_stage_refuses_mixed_coordinate_systems(spark):
    land = tracts(spark, (0.0, 0.0, 9.0, 9.0)).withMetadata("geometry", {"srid": 4269})
    x, y = CA_ZONE5_FT.columns(F.lit(-118.0), F.lit(34.0))
    there = spark.range(1).select(F.lit("f").alias("feed"), F.lit("1").alias("stop_id"), x.alias("x"), y.alias("y"))
    for stage in (lambda: coverage.tract_coverage(land, there), lambda: coverage.uncovered_parts(land, there), lambda: nearest.nearest_stop(land, there),
                  lambda: overlay.tract_stop_overlaps(land, there), lambda: overlay.stops_in_tracts(land, there),
                  lambda: marginal.stop_upgrade_gain(land, there, there)):
        with pytest.raises(ValueError, match="different coordinate systems"):
            stage()
    # A table without a noted system is not refused.
    assert overlay.stops_in_tracts(tracts(spark, (0.0, 0.0, 9.0, 9.0)), there).count() == 1


def test_report_columns_by_hand(spark):
    land = spark.createDataFrame([("a", 2.0, 5.0, 1), ("b", 0.0, 15.0, 2), ("c", 1.0, 25.0, 3), ("d", 4.0, None, 4)],
                                 "GEOID string, area_sqmi double, pct_zero_veh double, n int")
    gone = spark.createDataFrame([("a", 0.5), ("b", 0.0), ("d", 4.1)], "GEOID string, desert_area_sqmi double")
    whole = report.attach_desert_area(land, gone).withColumn("pct_desert_area", report.desert_share(F.col("desert_area_sqmi"), F.col("area_sqmi")))
    assert rows_of(whole, ["GEOID", "desert_area_sqmi", "pct_desert_area"]) == [
        ("a", 0.5, 25.0), ("b", 0.0, None), ("c", 0.0, 0.0), ("d", 4.1, 100.0)]
    shades = {r.GEOID: r[1] for r in report.choropleth(report.classify(whole)).select("GEOID", "shade").collect()}
    assert shades == {"a": 0.0, "b": 0.5, "c": 1.0, "d": None}
