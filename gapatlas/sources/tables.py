"""Readers for the raw input tables of the analysis.

Census payloads land as one row per HTTP response; tract boundaries as one row
per tract and vintage with nested polygon coordinates; GTFS feeds as text
tables with a ``feed`` column that is part of every key.  Only the columns a
job selects are read (column pruning reaches the Parquet scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapatlas import storage

CENSUS_PAYLOADS = "census_payloads"
TRACT_SHAPES = "tract_shapes"
GTFS_STOPS = "gtfs_stops"
GTFS_TRIPS = "gtfs_trips"
GTFS_STOP_TIMES = "gtfs_stop_times"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def landed(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file names under which a stream finds a table, be it one file or a folder of files."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return (path, "*") if storage.is_folder(spark, path) else (data_dir, f"{name}.parquet")


def census_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, CENSUS_PAYLOADS)


def tract_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, TRACT_SHAPES)


def gtfs_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, GTFS_STOPS)


def gtfs_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, GTFS_TRIPS)


def gtfs_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, GTFS_STOP_TIMES)
