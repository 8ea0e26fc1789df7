"""Rows at the edge of what the jobs expect, on small tables made up here with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gapatlas import jobs, storage
from gapatlas.operators import coverage, schedule
from gapatlas.plans import incremental, pipeline
from gapatlas.sources import gtfs
from gapatlas.sources.geo_io import require_same_srid

from conftest import rows_of

HEADER = '["NAME","B25044_001E","B25044_003E","B25044_010E","state","county","tract"]'


def payload(spark, fetch_id: int, rows: str):
    at = dt.datetime(2024, 2, 1) + dt.timedelta(hours=fetch_id)
    return spark.createDataFrame(
        [(fetch_id, 2022, "06", "037", at, at, 200, f"[{HEADER}{rows}]")],
        "fetch_id bigint, vintage int, state string, county string, requested_at timestamp, received_at timestamp, "
        "status int, body string")


def test_a_later_payload_without_tracts_empties_its_county(spark):
    path = storage.fresh_dir(spark, "test-vehicles")
    first = payload(spark, 1, ',["Tract 1","100","5","5","06","037","000100"]')
    incremental.write_vehicle_store(first, path)
    assert incremental.read_vehicle_store(spark, path).count() == 1
    assert incremental.merge_payloads(spark, path, payload(spark, 2, "")) == 1
    assert incremental.read_vehicle_store(spark, path).count() == 0
    assert incremental.merge_payloads(spark, path, first) == 0
    assert incremental.merge_payloads(spark, path, payload(spark, 3, ',["Tract 2","90","1","1","06","037","000200"]')) == 1
    assert [r.GEOID for r in incremental.read_vehicle_store(spark, path).collect()] == ["06037000200"]


def test_a_feed_name_of_digits_stays_text(spark, small_dir):
    path = storage.fresh_dir(spark, "test-frequent")
    row = [("007", "1", 34.0, -118.0, 600, 10.0, 1.0, 2.0)]
    incremental.write_frequent_store(spark.createDataFrame(row, ["feed", *incremental.FREQUENT_STORE_COLUMNS]), path)
    incremental.replace_feed(spark, small_dir, path, "bus")
    feeds = {r.feed for r in incremental.read_frequent_store(spark, path).select("feed").distinct().collect()}
    assert feeds == {"007", "bus"}


def test_a_report_file_is_in_order(spark):
    path = storage.fresh_dir(spark, "test-report")
    pipeline.write_csv(spark.range(50).select((49 - F.col("id")).alias("id")).repartition(5), path, sorted_by="id")
    assert [r.id for r in pipeline.read_csv_lines(spark, path, "id bigint").orderBy("line").collect()] == list(range(50))


def test_tables_of_different_coordinate_systems_do_not_meet(spark):
    try:
        require_same_srid(spark.sql("SELECT 2229 AS srid"), spark.sql("SELECT 4326 AS srid"))
    except ValueError as e:
        assert "2229" in str(e)
    else:
        raise AssertionError("different systems were accepted")


def test_positions_number_the_sorted_arrivals(spark):
    rows = [("bus", str(i % 7), None if i % 5 == 0 else str(i % 3), i * 37 % 400) for i in range(900)]
    peak = spark.createDataFrame(rows, "feed string, stop_id string, route_id string, arrival_sec bigint")
    got = [tuple(r)[1:] for r in schedule.arrival_positions(peak).orderBy("position").collect()]
    assert got == sorted(rows, key=lambda r: (r[0], r[1], r[2] is None, r[2] or "", r[3]))


def test_validation_counts_by_hand(spark):
    times = [("bus", "t1", "1", "s1", "07:00:00"), ("bus", "t1", "1", "s1", "07:00:00"), ("bus", "t1", "2", "s9", None),
             ("bus", "t2", "1", "s1", "25:00:00"), ("bus", "t2", "2", "s1", "noon")]
    report = gtfs.validation_report(
        spark.createDataFrame([("bus", "s1")], "feed string, stop_id string"),
        spark.createDataFrame([("bus", "t1", None)], "feed string, trip_id string, route_id string"),
        spark.createDataFrame(times, "feed string, trip_id string, stop_sequence string, stop_id string, arrival_time string"))
    assert [tuple(r) for r in report.collect()] == [("bus", 1, 2, 1, 1, 1, 1, 1)]


def test_restart_folder_follows_the_input_files(spark, tmp_path):
    for t in pipeline.INPUT_TABLES:
        spark.range(1).write.parquet(f"{tmp_path}/{t}.parquet")
    before = pipeline.restart_dir(spark, str(tmp_path))
    assert pipeline.restart_dir(spark, f"{tmp_path}/") == before
    spark.range(2).write.mode("append").parquet(f"{tmp_path}/gtfs_trips.parquet")
    assert pipeline.restart_dir(spark, str(tmp_path)) != before


def test_exact_trip_counts_beside_their_estimate(spark, small_dir):
    expected = {(r.feed, r.stop_id): r.n for r in spark.read.parquet(f"{small_dir}/gtfs_stop_times.parquet").groupBy(
        "feed", "stop_id").agg(F.countDistinct("trip_id").alias("n")).collect()}
    got = jobs.stop_trip_count_exact(spark, small_dir).collect()
    assert {(r.feed, r.stop_id): r.trips for r in got} == expected
    assert all(abs(r.error_pct) <= 5 for r in got)


def test_census_report_adds_up(spark, small_dir):
    report = jobs.census_validation_report(spark, small_dir).toPandas().set_index("county_fips")
    boundaries = {r.GEOID for r in jobs.tract_boundary_ingest(spark, small_dir).select("GEOID").collect()}
    census = {r.GEOID for r in jobs.vehicle_table(spark, small_dir).select("GEOID").collect() if r.GEOID}
    for county, row in report.iterrows():
        drawn, known = ({g for g in s if g.startswith(county)} for s in (boundaries, census))
        assert (row.matched, row.census_only, row.boundary_only) == (
            len(drawn & known), len(known - drawn), len(drawn - known))
    assert report.matched.sum() + report.boundary_only.sum() == len(boundaries)


def test_coverage_update_writes_only_affected_tracts(spark, small_dir):
    stages = pipeline.Stages(spark, small_dir, storage.fresh_dir(spark, "coverage-store"))
    tracts, new = stages.tracts(), stages.frequent_stops()
    old, path = new.where("feed != 'rail'"), storage.fresh_dir(spark, "coverage-store")
    incremental.write_coverage_store(tracts, old, path)
    n = incremental.update_coverage(spark, path, tracts, old, new)
    assert 0 < n < tracts.count()
    assert spark.read.parquet(path).where("version = 1").count() == n
    assert incremental.update_coverage(spark, path, tracts, new, new) == 0
    got = incremental.read_coverage_store(spark, path)
    assert rows_of(got) == rows_of(coverage.tract_coverage(tracts, new).select(got.columns))


def test_full_writes_leave_no_old_parts(spark, tmp_path):
    rows = spark.createDataFrame([("a", "1"), ("b", "2")], "feed string, stop_id string")
    for c in incremental.FREQUENT_STORE_COLUMNS[1:]:
        rows = rows.withColumn(c, F.lit(None).cast("bigint" if c == "min_headway_sec" else "double"))
    for part in (rows, rows.where("feed = 'a'")):
        incremental.write_frequent_store(part, str(tmp_path / "stops"))
    assert [r.feed for r in incremental.read_frequent_store(spark, str(tmp_path / "stops")).collect()] == ["a"]
