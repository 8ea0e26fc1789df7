"""Jobs over the made-up town, against values worked out by hand from its measures (see town.py)."""

from __future__ import annotations

import pytest

import town
from conftest import rows_of
from gapatlas import jobs
from town import REACHED

A, B, C, D = town.TRACTS
DESERT, HIGH, LOW = "High Need / Low Access (Desert)", "High Need / High Access", "Low Need / Low Access"

#: Job, the columns to compare (all, if None) and its rows. A keeps 1 - REACHED = 0.2159 square miles out of reach, B 2 - REACHED.
EXPECTED = {
    "access_gap_summary": (None, [(HIGH, 1, 100, 30, 25.0), (DESERT, 2, 60, 20, 50.0), (LOW, 1, 200, 10, 25.0)]),
    "county_need_access_summary": (None, [("06", "037", HIGH, 1, 100, 30, 50.0), ("06", "037", LOW, 1, 200, 10, 50.0),
                                          ("06", "059", DESERT, 2, 60, 20, 100.0)]),
    "county_unserved_households": (None, [("06", "037", 40, 30 * 0.2159 + 10 * 0.608, 31.39), ("06", "059", 20, 20.0, 100.0)]),
    "top_desert_tracts_by_county": (None, [("06", "037", 1, A, 30 * 0.2159), ("06", "037", 2, B, 6.08), ("06", "059", 1, C, 15.0),
                                           ("06", "059", 2, D, 5.0)]),
    "tract_boundary_ingest": (["GEOID", "srid", "parts", "rings", "vertices"], [(g, 4269, 1, 1, 5) for g in town.TRACTS]),
    "geo_table_scan": (None, [(g, 4269, 1, 5) for g in town.TRACTS]),
    "gtfs_feed_scan": (None, [("bus", 3, 13 + 3, 2 * 13 + 3, True), ("rail", 1, 13, 13, True)]),
    "tract_demographics_join": (None, [(A, "100", f"Tract {A}", 100, 30, 30.0), (B, "200", f"Tract {B}", 200, 10, 5.0),
                                       (C, "300", f"Tract {C}", 50, 15, 30.0), (D, "400", f"Tract {D}", 10, 5, 50.0)]),
    "tracts_with_vehicles": (None, [(A, "037", 100, 30, 30.0, 1.0), (B, "037", 200, 10, 5.0, 2.0), (C, "059", 50, 15, 30.0, 1.0),
                                    (D, "059", 10, 5, 50.0, 1.0)]),
    "stop_buffers": (None, [(*s, 65, round(REACHED, 6)) for s in [("bus", "1"), ("bus", "2"), ("rail", "1")]]),
    "coverage_dissolve": (None, [(3, round(2 * REACHED, 4))]),
    "tract_coverage": (["GEOID", "desert_area_sqmi", "pct_desert_area"], [(A, 0.2159, 21.59), (B, 1.2159, 60.8), (C, 1.0, 100.0), (D, 1.0, 100.0)]),
    "desert_area": (None, [(A, 0.2159), (B, 1.2159), (C, 1.0), (D, 1.0)]),
    "mean_desert_pct": (None, [((21.59 + 60.8 + 200) / 4, 4, 0)]),
    "tract_buffer_spatial_join": (None, [(A, "bus", "1", 0.7841), (A, "rail", "1", 0.7841), (B, "bus", "2", 0.7841)]),
    "stop_catchment_households": (None, [("bus", "1", 100 * REACHED, 30 * REACHED), ("bus", "2", 200 * REACHED / 2, 10 * REACHED / 2),
                                         ("rail", "1", 100 * REACHED, 30 * REACHED)]),
    "frequent_stop_counts_by_tract": (None, [(A, 2), (B, 1), (C, 0), (D, 0)]),
    "desert_tract_clusters": (None, [(C, C, 2, 20), (D, C, 2, 20)]),
    "frequent_zone_components": (None, [("bus", "1", "bus", "1", 2), ("bus", "2", "bus", "2", 1), ("rail", "1", "bus", "1", 2)]),
    # The rail stop keeps the middle of A within reach when the bus goes.
    "route_withdrawal_impact": (None, [("bus", "route 1", 2, REACHED, 10 * REACHED / 2), ("bus", "route 9", 0, 0.0, 0.0), ("rail", "route 1", 1, 0.0, 0.0)]),
}


@pytest.fixture(scope="module")
def town_dir(spark, tmp_path_factory):
    return town.build(spark, str(tmp_path_factory.mktemp("town")))


@pytest.mark.parametrize("job", EXPECTED)
def test_values(spark, town_dir, job):
    columns, want = EXPECTED[job]
    got = rows_of(getattr(jobs, job)(spark, town_dir), columns, digits=5)
    assert len(got) == len(want)
    for row, expected in zip(got, sorted(want), strict=True):
        assert row == pytest.approx(expected, abs=2e-5)


def test_radius_sweep(spark, town_dir):
    small = REACHED / 4  # within half the distance
    assert rows_of(jobs.buffer_radius_sweep(spark, town_dir, radii=(1320, 2640))) == [
        (1320, pytest.approx((100 * (1 - small) + 100 * (1 - small / 2) + 200) / 4, abs=0.01), 4), (2640, 70.5975, 3)]


def test_projected_boxes_and_points(spark, town_dir):
    (x, y), mile = town.CORNER, town.MILE
    boxes = {r.GEOID: (r.min_x - x, r.min_y - y, r.max_x - x, r.max_y - y) for r in jobs.project_tracts(spark, town_dir).collect()}
    for g, ((left, low, width, height), *_) in town.TRACTS.items():
        assert boxes[g] == pytest.approx((left * mile, low * mile, (left + width) * mile, (low + height) * mile), abs=1e-6)
    points = {(r.feed, r.stop_id): (r.x, r.y, r.srid) for r in jobs.stop_points(spark, town_dir).collect()}
    assert points == {s: (*town.degrees(*p), 4326) for s, p in town.STOPS.items()}
    saved = {r.GEOID: (r.srid, r.min_x, r.min_y) for r in jobs.geo_table_sink(spark, town_dir).collect()}
    assert saved[A][0] == 4269 and saved[A][1:] == pytest.approx(town.degrees(0, 0), abs=1e-4)


def test_parameters_reach_the_jobs(spark, town_dir):
    hourly = jobs.BASE.__class__(limit_min=60.0, counties=(("06", "059"),), radius_ft=1320.0)
    assert rows_of(jobs.frequent_stop_counts_by_tract(spark, town_dir, hourly)) == [(C, 1), (D, 0)]
    assert rows_of(jobs.tract_coverage(spark, town_dir, hourly), ["GEOID", "desert_area_sqmi"]) == [(C, round(1 - REACHED / 4, 4)), (D, 1.0)]
    assert jobs.tract_demographics_join(spark, town_dir, 2021).count() == 0
