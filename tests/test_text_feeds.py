"""Timetable feeds read from text files, each under its own header."""

import logging

import pytest

from gapatlas import jobs
from gapatlas.sources import gtfs


def write_feed(folder, stops: str, trips: str, stop_times: str) -> str:
    folder.mkdir()
    for name, content in (("stops", stops), ("trips", trips), ("stop_times", stop_times)):
        (folder / f"{name}.txt").write_text(content, newline="")
    return str(folder)


@pytest.fixture
def feeds(tmp_path):
    """Made-up feeds: two with different column orders, one without stops."""
    a = write_feed(tmp_path / "a", 'stop_id,stop_name,stop_lat,stop_lon\n007," Main ""St"", \\\nBay 1 ",34.0,-118.0\n8,NA,34.1,-118.1\n',
                   "route_id,service_id,trip_id\nR,D,t1\nR,D,t2\n",
                   "trip_id,arrival_time,departure_time,stop_id,stop_sequence\nt1,07:00:00,07:00:00,007,1\nt2,07:10:00,,007,1\n"
                   "t1,07:20:00,07:20:00,8,2\nt2,08:20:00,08:20:00,8,2\n")
    b = write_feed(tmp_path / "b", "stop_lon,extra,stop_lat,stop_id\n-118.5,x,34.5,007\n",
                   "trip_id,route_id\nt1,R\nt2,R\nt3,\n",
                   "stop_sequence,stop_id,trip_id,departure_time,arrival_time\n1,007,t1,,16:00:00\n1,007,t2,,16:15:00\n1,007,t3,,16:16:00\n")
    none = write_feed(tmp_path / "none", "stop_id,stop_name,stop_lat,stop_lon\n", "trip_id,route_id\nt1,R\n", "trip_id,stop_id\n")
    return {"a": a, "b": b, "none": none}


def test_frequent_stops_of_feeds_with_different_headers(spark, feeds, caplog):
    with caplog.at_level(logging.WARNING):
        got = sorted(tuple(r) for r in jobs.text_feed_frequent_stops(spark, feeds).collect())
    assert got == [("a", "007", ' Main "St", \\\nBay 1 ', 34.0, -118.0, 600, 10.0), ("b", "007", None, 34.5, -118.5, 900, 15.0)]
    assert "none" in caplog.text


def test_large_files_are_split_unless_fields_hold_line_breaks(spark, feeds):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = {name: rows.collect() for name, rows in gtfs.read_text_feeds(spark, feeds).items()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        t = gtfs.read_text_feeds(spark, feeds)
        assert t["stop_times"].rdd.getNumPartitions() > gtfs.read_text_feeds(spark, {"b": feeds["b"]})["stops"].rdd.getNumPartitions() + 3
        assert {name: sorted(map(str, rows.collect())) for name, rows in t.items()} == {
            name: sorted(map(str, rows)) for name, rows in whole.items()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_feed_without_a_stop_file_is_skipped(spark, feeds, tmp_path, caplog):
    (tmp_path / "bare").mkdir()
    (tmp_path / "bare" / "trips.txt").write_text("trip_id,route_id\nt1,R\n")
    with caplog.at_level(logging.WARNING):
        got = jobs.text_feed_frequent_stops(spark, {"b": feeds["b"], "bare": str(tmp_path / "bare")}).collect()
    assert [r.feed for r in got] == ["b"] and "bare" in caplog.text
    with pytest.raises(RuntimeError, match="no timetable feed has stops"):
        jobs.text_feed_frequent_stops(spark, {"bare": str(tmp_path / "bare")})


def test_feeds_without_any_stop_fail(spark, feeds):
    with pytest.raises(RuntimeError, match="no timetable feed has stops"):
        jobs.text_feed_frequent_stops(spark, {"none": feeds["none"]})


def test_service_dates_of_odd_calendars(spark):
    days = ["1", "0", "0", "0", "0", "0", "1 "]
    rows = [("f", "mondays", *days, "20240101", "20240115"), ("f", "no such day", *days, "20240101", "20240230"),
            ("f", "blank", *days, "20240101 ", "20240115"), ("f", "backwards", *days, "20240115", "20240101")]
    calendar = spark.createDataFrame(rows * 2, ["feed", "service_id", *gtfs.WEEKDAYS, "start_date", "end_date"])
    got = sorted((r["service_id"], r["service_date"].isoformat()) for r in gtfs.service_dates(calendar).collect())
    assert got == [("mondays", "2024-01-01"), ("mondays", "2024-01-08"), ("mondays", "2024-01-15")]
