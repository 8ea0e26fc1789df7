"""gapatlas: transit-access gap analysis on Spark.

Combines census vehicle-availability tables, tract boundary polygons and GTFS
timetables to find tracts where many households have no car and little of the
area lies within walking distance of frequent peak-hour transit.  Every stage is
a DataFrame operator; the whole analysis is one lazy plan per stage table.
"""

__all__ = ["defaults"]
