"""Tract boundaries: one vintage, padded keys, one row per tract.

Boundary rows arrive in longitude/latitude with nested polygon coordinates.
Some keys lost their leading zero upstream, and a boundary file loaded twice
repeats rows; both are repaired here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapatlas import defaults
from gapatlas.functions import geometry as geo
from gapatlas.functions.numeric import pad_geoid

TRACT_COLUMNS = ["GEOID", "STATEFP", "COUNTYFP", "TRACTCE", "NAME", "ALAND", "AWATER", "srid"]


def in_counties(state: Column, county: Column, counties) -> Column:
    cond = F.lit(False)
    for s, c in counties:
        cond = cond | ((state == F.lit(s)) & (county == F.lit(c)))
    return cond


def county_rows(shapes: DataFrame, counties=defaults.STUDY_COUNTIES) -> DataFrame:
    """Boundary rows (any vintage) of the given (state, county) pairs, repeats kept."""
    return shapes.filter(in_counties(F.col("STATEFP"), F.col("COUNTYFP"), counties))


def one_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep one row per key when repeated rows are copies of each other."""
    w = Window.partitionBy(*key).orderBy(F.lit(1))
    return df.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")


def tract_table(shapes: DataFrame, vintage: int = defaults.VINTAGE, counties=None) -> DataFrame:
    """Tracts of one vintage with padded GEOID and shape counts, geometry kept."""
    rows = shapes.filter(F.col("vintage") == F.lit(vintage))
    if counties is not None:
        rows = rows.filter(in_counties(F.col("STATEFP"), F.col("COUNTYFP"), counties))
    rows = rows.withColumn("GEOID", pad_geoid("GEOID"))
    rows = one_per_key(rows, ["GEOID"])
    return rows.select(
        *TRACT_COLUMNS,
        geo.part_count(F.col("geometry")).cast("int").alias("parts"),
        geo.ring_count(F.col("geometry")).cast("int").alias("rings"),
        geo.vertex_count(F.col("geometry")).cast("int").alias("vertices"),
        "geometry",
    )


def padded_keys(shapes: DataFrame) -> DataFrame:
    """Every distinct raw GEOID with its padded form."""
    raw = shapes.select("GEOID").distinct()
    return raw.select("GEOID", pad_geoid("GEOID").alias("geoid_padded")).withColumn(
        "was_padded", F.col("geoid_padded") != F.col("GEOID")
    )


def boundary_changes(shapes: DataFrame, old: int = 2020, new: int = 2022) -> DataFrame:
    """Per padded GEOID: added, removed, changed or same between two vintages."""
    def side(v: int, tag: str) -> DataFrame:
        rows = shapes.filter(F.col("vintage") == F.lit(v)).select(
            pad_geoid("GEOID").alias("GEOID"), F.col("ALAND").alias(f"aland_{tag}"), F.col("geometry").alias(f"g_{tag}")
        )
        return one_per_key(rows, ["GEOID"])

    both = side(old, "old").join(side(new, "new"), "GEOID", "full")
    status = (
        F.when(F.col("g_old").isNull(), F.lit("added"))
        .when(F.col("g_new").isNull(), F.lit("removed"))
        .when(F.col("g_old") == F.col("g_new"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select("GEOID", status.alias("status"), "aland_old", "aland_new")
