"""Geo tables on Parquet: geometry, its coordinate system and per-row bounding boxes.

A geo table stores the nested geometry column unchanged, an ``srid`` column and
``min_x``, ``min_y``, ``max_x``, ``max_y``; the box columns carry Parquet
statistics, so a spatial filter on them skips whole row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapatlas import storage
from gapatlas.functions import geometry as geo


def with_bbox(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    x0, y0, x1, y1 = geo.bbox(F.col(geometry))
    return df.withColumn("min_x", x0).withColumn("min_y", y0).withColumn("max_x", x1).withColumn("max_y", y1)


def write_geo_table(df: DataFrame, path: str, geometry: str = "geometry") -> None:
    """Save a table with geometry, srid and bounding box; replaces earlier contents of ``path``."""
    if "srid" not in df.columns:
        raise ValueError("a geo table needs an srid column")
    storage.write_parquet(with_bbox(df, geometry), path)


def read_geo_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def table_srid(df: DataFrame) -> int | None:
    """The srid of a table's positions, or None if it tells none.

    Projected columns carry it in their metadata, which Parquet keeps, so it is known while a job is
    planned. For other tables the column ``srid`` is read; rows that disagree are an error.
    """
    for name in ("geometry", "x"):
        if name in df.columns and "srid" in df.schema[name].metadata:
            return df.schema[name].metadata["srid"]
    if "srid" not in df.columns:
        return None
    row = df.agg(F.min("srid").alias("lo"), F.max("srid").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    if row["lo"] != row["hi"]:
        raise ValueError(f"table mixes coordinate systems {row['lo']} and {row['hi']}")
    return int(row["lo"])


def require_same_srid(*tables: DataFrame) -> int | None:
    """Fail unless every table uses the same coordinate system; returns it."""
    found = {s for s in (table_srid(t) for t in tables) if s is not None}
    if len(found) > 1:
        raise ValueError(f"tables use different coordinate systems: {sorted(found)}")
    return found.pop() if found else None
