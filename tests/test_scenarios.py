"""Comparisons of settings, days and measures, each against a separate run of the analysis."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from gapatlas import defaults, jobs, storage
from gapatlas.plans import pipeline


def test_each_scenario_equals_its_own_analysis(spark, small_dir):
    got = jobs.access_gap_scenarios(spark, small_dir).cache()
    strict = pipeline.Params(counties=defaults.STUDY_COUNTIES, limit_min=10.0, radius_ft=1320.0)
    alone = pipeline.run_analysis(spark, small_dir, storage.fresh_dir(spark, "test-scenario"), strict)
    assert rows_of(got.where("scenario = 'strict'").drop("scenario")) == rows_of(alone)
    totals = {r.scenario: (r.tracts, r.low) for r in got.groupBy("scenario").agg(
        F.sum("tract_count").alias("tracts"),
        F.sum(F.when(F.col("classification").contains("Low Access"), F.col("tract_count")).otherwise(0)).alias("low")).collect()}
    assert set(totals) == {"base", "earlier", "strict"}
    assert totals["base"][0] == totals["strict"][0] and totals["base"][1] <= totals["strict"][1]


def test_polygon_areas_equal_the_desert_area(spark, small_dir):
    measured = {r.GEOID: r.uncovered_sqmi for r in jobs.tract_coverage_difference_areas(spark, small_dir).collect()}
    desert = {r.GEOID: r.desert_area_sqmi for r in jobs.tract_coverage(spark, small_dir).collect()}
    assert measured.keys() == desert.keys()
    assert all(measured[g] == pytest.approx(desert[g], abs=1.01e-4) for g in desert)


def test_access_lost_between_two_days(spark, small_dir):
    rows = jobs.weekend_access_loss(spark, small_dir).collect()
    households = {r.GEOID: r.zero_veh_households for r in jobs.tracts_with_vehicles(spark, small_dir).collect()}
    assert len(rows) == len(households)
    for r in rows:
        n = households[r.GEOID]
        if n is None or n < 0 or r.pct_desert_weekday is None:
            assert r.lost_zero_veh is None
        else:
            assert r.lost_zero_veh == pytest.approx(n * (r.pct_desert_sunday - r.pct_desert_weekday) / 100)
    without_service = jobs.weekend_access_loss(spark, small_dir, sunday="2030-01-06").collect()
    assert {r.pct_desert_sunday for r in without_service} <= {100.0, None}
