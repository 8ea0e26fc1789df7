"""Tracts with vehicle access, projected to state-plane feet, with planar area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapatlas import defaults
from gapatlas.functions import geometry as geo
from gapatlas.functions.numeric import round_half_even
from gapatlas.functions.projection import CA_ZONE5_FT, LambertConic


def demographics_join(tracts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Left join of tracts to census vehicle rows on GEOID; both NAME columns kept apart."""
    v = vehicles.select(
        "GEOID", F.col("NAME").alias("NAME_census"), "total_households", "zero_veh_households", "pct_zero_veh"
    )
    return tracts.withColumnRenamed("NAME", "NAME_tract").join(v, "GEOID", "left")


def project_tracts(tracts: DataFrame, projection: LambertConic = CA_ZONE5_FT,
                   srid: int = defaults.SRID_CA_ZONE5_FT) -> DataFrame:
    """Every vertex projected (structure and order kept); srid updated."""
    return tracts.withColumn("geometry", projection.geometry(F.col("geometry"))).withColumn("srid", F.lit(srid))


def with_area(tracts: DataFrame) -> DataFrame:
    """Planar area in square feet (unrounded) and square miles (rounded half-to-even, 4 decimals)."""
    return tracts.withColumn("area_ft2", geo.polygon_area(F.col("geometry"))).withColumn(
        "area_sqmi", round_half_even(F.col("area_ft2") / defaults.SQFT_PER_SQMI, 4)
    )


def tracts_with_vehicles(tracts: DataFrame, vehicles: DataFrame, projection: LambertConic = CA_ZONE5_FT) -> DataFrame:
    """Tracts of the boundary table with need figures, projected geometry and area."""
    joined = demographics_join(tracts, vehicles)
    return with_area(project_tracts(joined, projection))
