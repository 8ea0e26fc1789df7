"""A made-up town with round measures, as raw tables.

    y                          | D 1x1 |
    |                  | C 1x1 |-------+
    |  (two miles of nothing)  +-------+
    |
    | A 1x1 | B 2x1, with one stop in its middle |
    +-------------------------------------------- x

Sizes are in miles. A has a bus and a rail stop in its middle, at the same place; B has a bus stop in its middle.
These stops are served every ten minutes in the morning peak. C has a stop that is served once an hour.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np

from gapatlas.functions.projection import CA_ZONE5_FT

MILE = 5280.0
CORNER = (6_500_000.0, 1_850_000.0)
#: x, y, width, height in miles; county, households, owners' and renters' households without a vehicle.
TRACTS = {
    "06037000100": ((0, 0, 1, 1), 100, 20, 10),
    "06037000200": ((1, 0, 2, 1), 200, 5, 5),
    "06059000300": ((2, 3, 1, 1), 50, 15, None),
    "06059000400": ((3, 3.5, 1, 1), 10, 2, 3),
}
STOPS = {("bus", "1"): (0.5, 0.5), ("rail", "1"): (0.5, 0.5), ("bus", "2"): (2, 0.5), ("bus", "9"): (2.5, 3.5)}
#: Square miles within half a mile of a stop, as a polygon of 64 sides.
REACHED = 32 * 0.25 * math.sin(2 * math.pi / 64)


def degrees(x: float, y: float) -> tuple[float, float]:
    """Longitude and latitude of a place given in miles, found by correcting a guess."""
    goal, at = np.array(CORNER) + np.array([x, y]) * MILE, np.array([-118.2, 34.0])
    for _ in range(8):
        here = np.array(CA_ZONE5_FT.forward(*at))
        slope = np.array([(np.array(CA_ZONE5_FT.forward(*(at + step))) - here) / 1e-4 for step in np.eye(2) * 1e-4]).T
        at = at + np.linalg.solve(slope, goal - here)
    return float(at[0]), float(at[1])


def build(spark, folder: str) -> str:
    def write(name: str, rows: list, schema: str) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    at, payloads, shapes = dt.datetime(2024, 2, 1), [], []
    header = ["NAME", "B25044_001E", "B25044_003E", "B25044_010E", "state", "county", "tract"]
    for i, county in enumerate(("037", "059")):
        own = [[f"Tract {g}", str(n), str(o), None if r is None else str(r), g[:2], g[2:5], g[5:]]
               for g, (_, n, o, r) in TRACTS.items() if g[2:5] == county]
        payloads.append((i, 2022, "06", county, at, at, 200, json.dumps([header, *own])))
    write("census_payloads", payloads, "fetch_id bigint, vintage int, state string, county string, requested_at timestamp, "
                                       "received_at timestamp, status int, body string")
    for g, ((x, y, w, h), *_) in TRACTS.items():
        ring = [dict(zip("xy", degrees(*p), strict=True)) for p in [(x, y), (x, y + h), (x + w, y + h), (x + w, y), (x, y)]]
        shapes.append((g, g[:2], g[2:5], g[5:], g[-3:], f"Census Tract {g[-3:]}", 2022, 0, 0, 4269, [[ring]]))
    write("tract_shapes", shapes, "GEOID string, STATEFP string, COUNTYFP string, TRACTCE string, NAME string, NAMELSAD string, vintage int, "
                                  "ALAND bigint, AWATER bigint, srid int, geometry array<array<array<struct<x:double,y:double>>>>")
    write("gtfs_stops", [(f, s, f"Stop {s}", *map(str, reversed(degrees(*p)))) for (f, s), p in STOPS.items()],
          "feed string, stop_id string, stop_name string, stop_lat string, stop_lon string")
    trips, times = [], []
    for feed, stops, every in (("bus", ("1", "2"), 10), ("rail", ("1",), 10), ("bus", ("9",), 60)):
        for minute in range(0, 121, every):
            trip = f"{stops[0]}-{minute}"
            trips.append((feed, f"route {stops[0]}", "daily", trip))
            clock = f"{7 + minute // 60:02d}:{minute % 60:02d}:00"
            times += [(feed, trip, s, clock, clock, str(k)) for k, s in enumerate(stops)]
    write("gtfs_trips", trips, "feed string, route_id string, service_id string, trip_id string")
    write("gtfs_stop_times", times, "feed string, trip_id string, stop_id string, arrival_time string, departure_time string, stop_sequence string")
    return folder
