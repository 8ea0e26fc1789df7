"""Frequent stops of each date against a plain search over made-up services."""

from __future__ import annotations

import datetime as dt
import re
from itertools import pairwise

from conftest import rows_of

from gapatlas.operators import schedule

DAYS = [dt.date(2024, 1, d) for d in range(1, 7)]
RUNS = {"week": DAYS[:4], "extra": DAYS[2:5], "late": DAYS[3:], "idle": []}
# (stop, route, service, seconds after 07:00); None and repeats included.
ARRIVALS = [("a", "1", "week", 0), ("a", "1", "week", 840), ("a", "1", "extra", 300), ("a", "1", "late", 300), ("a", "2", "late", 0),
            ("a", "2", "late", 60), ("b", "1", "extra", 500), ("b", "1", "extra", 500), ("b", "1", "week", 100), ("c", "1", "week", 0),
            ("c", "2", "week", 60), ("d", None, "week", 0), ("d", None, "week", 60), ("e", "1", None, 0), ("e", "1", None, 60),
            ("f", "1", "idle", 0), ("f", "1", "idle", 60), ("g", "1", "week", 0), ("g", "1", "week", 906), ("g", "1", "late", 2000),
            ("unlisted", "1", "week", 0), ("unlisted", "1", "week", 60)]


def _frequent(spark):
    peak = spark.createDataFrame([("bus", s, r, v, 25200 + sec) for s, r, v, sec in ARRIVALS],
                                 "feed string, stop_id string, route_id string, service_id string, arrival_sec int")
    dates = spark.createDataFrame([("bus", v, d) for v, days in RUNS.items() for d in days], "feed string, service_id string, service_date date")
    stops = spark.createDataFrame([("bus", s) for s in "abcdefg"], "feed string, stop_id string")
    return schedule.frequent_stops_by_date(stops, None, None, dates, peak=peak)


def test_matches_plain_search(spark):
    expected = []
    for day in DAYS:
        for stop in "abcdefg":
            gaps = []
            for route in "12":
                secs = sorted(sec for s, r, v, sec in ARRIVALS if (s, r) == (stop, route) and v and day in RUNS[v])
                gaps += [b - a for a, b in pairwise(secs)]
            if gaps and round(min(gaps) / 60, 1) <= 15:
                expected.append(("bus", day, stop, min(gaps)))
    found = rows_of(_frequent(spark), ["feed", "service_date", "stop_id", "min_headway_sec"])
    assert found == sorted(expected)
    assert {r[2] for r in found} == {"a", "b"}


def test_arrivals_are_not_gathered_for_each_timetable(spark):
    plan = _frequent(spark)._jdf.queryExecution().optimizedPlan().toString()
    keys = [k for k, gathered in re.findall(r"Aggregate \[(.*?)\], \[(.*)\]", plan) if re.search(r"\b(secs|arrival_sec)#", gathered)]
    assert keys and not any("timetable#" in k for k in keys)
