"""Plan properties that matter at scale: column pruning and filter pushdown at the Parquet scan, and what is shuffled."""

from __future__ import annotations

import re

from gapatlas import jobs, storage
from gapatlas.operators import schedule
from gapatlas.sources import gtfs, tables


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stop_times_scan_reads_only_needed_columns(spark, small_dir):
    hf = schedule.high_frequency_stops(tables.gtfs_stops(spark, small_dir), tables.gtfs_stop_times(spark, small_dir),
                                       tables.gtfs_trips(spark, small_dir))
    plan = _physical(hf)
    assert "stop_times.parquet" in plan
    for unused in ("shape_dist_traveled", "pickup_type", "drop_off_type", "timepoint"):
        assert unused not in plan


def test_vintage_filter_reaches_census_scan(spark, small_dir):
    plan = _physical(jobs.census_payload_check(spark, small_dir).filter("vintage = 2022"))
    assert "PushedFilters" in plan and "EqualTo(vintage,2022)" in plan


def test_trip_route_scan_is_pruned(spark, small_dir):
    plan = _physical(jobs.stop_time_route_join(spark, small_dir))
    for unused in ("trip_headsign", "block_id", "shape_id", "service_id"):
        assert unused not in plan


def test_tasks_follow_the_size_of_the_timetable(spark, small_dir, monkeypatch):
    monkeypatch.setattr(gtfs, "TASK_BYTES", storage.input_bytes(tables.gtfs_stop_times(spark, small_dir)) // 20)
    assert re.search(r"hashpartitioning\(feed#\d+, trip_id#\d+, 2\d\)", _physical(jobs.peak_window_filter(spark, small_dir)))


def test_tasks_that_sort_arrivals_follow_the_size_of_the_timetable(spark, small_dir, monkeypatch):
    monkeypatch.setattr(gtfs, "TASK_BYTES", storage.input_bytes(tables.gtfs_stop_times(spark, small_dir)) // 20)
    dealt = re.findall(r"hashpartitioning\(feed#\d+, stop_id#\d+, route_id#\d+[^)]* (\d+)\)", _physical(jobs.arrival_headway(spark, small_dir)))
    assert dealt and all(int(n) >= 20 for n in dealt)


def test_ranges_of_sorted_arrivals_follow_the_size_of_the_timetable(spark, small_dir, monkeypatch):
    monkeypatch.setattr(gtfs, "TASK_BYTES", storage.input_bytes(tables.gtfs_stop_times(spark, small_dir)) // 20)
    written = [f for f in jobs.arrival_order(spark, small_dir).inputFiles() if "arrival-order" in f]
    assert len(written) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_validation_shuffles_stop_times_once(spark, small_dir):
    plan = _physical(jobs.gtfs_validation_report(spark, small_dir))
    assert not re.search(r"hashpartitioning\([^)]*(stop_sequence|arrival_time)#", plan)


def test_copies_for_timetables_are_not_shuffled(spark, small_dir):
    plan = _physical(jobs.gtfs_calendar_frequency(spark, small_dir))
    assert "timetable" in plan and not re.search(r"hashpartitioning\([^)]*route_id#[^)]*timetable#", plan)
