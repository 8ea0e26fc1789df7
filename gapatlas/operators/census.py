"""Census operators: estimates to numbers, zero-vehicle need per tract.

Need is the share of households without a vehicle (owner plus renter
households with none), in percent to two decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapatlas import defaults
from gapatlas.functions.numeric import decimal_or_null, integer_or_null, round_half_even
from gapatlas.sources import census as census_src

VEHICLE_COLUMNS = ["GEOID", "NAME", "total_households", "zero_veh_households", "pct_zero_veh"]


def geoid(state: Column, county: Column, tract: Column) -> Column:
    """state || county || tract as exact text; NULL if any part is NULL."""
    return F.concat(state, county, tract)


def coerce_estimates(rows: DataFrame) -> DataFrame:
    """Estimate texts as doubles: plain decimal numbers only, anything else NULL."""
    return rows.select(
        "fetch_id",
        "row_number",
        decimal_or_null(defaults.HOUSEHOLDS_COL).alias("total"),
        decimal_or_null(defaults.OWNER_ZERO_COL).alias("owner_zero"),
        decimal_or_null(defaults.RENTER_ZERO_COL).alias("renter_zero"),
    )


def zero_vehicle(owner: Column, renter: Column) -> Column:
    """Owner plus renter households without a vehicle; a missing part counts zero."""
    return F.coalesce(owner, F.lit(0)) + F.coalesce(renter, F.lit(0))


def share_pct(part: Column, total: Column, digits: int = 2) -> Column:
    """part / total * 100, rounded half-to-even; NULL when total is NULL or 0."""
    return F.when(total != 0, round_half_even(part.cast("double") / total.cast("double") * 100.0, digits))


def vehicle_rows(rows: DataFrame) -> DataFrame:
    """Parsed census rows (text) to typed vehicle rows; estimates must be whole numbers."""
    total = integer_or_null(defaults.HOUSEHOLDS_COL)
    zero = zero_vehicle(integer_or_null(defaults.OWNER_ZERO_COL), integer_or_null(defaults.RENTER_ZERO_COL))
    return rows.select(
        "*",
        geoid(F.col("state"), F.col("county"), F.col("tract")).alias("GEOID"),
        total.alias("total_households"),
        zero.alias("zero_veh_households"),
    ).withColumn("pct_zero_veh", share_pct(F.col("zero_veh_households"), F.col("total_households")))


def vehicle_table(payloads: DataFrame, vintage: int = defaults.VINTAGE, lineage: bool = False) -> DataFrame:
    """One vehicle-access row per tract of the current usable payloads of ``vintage``.

    With ``lineage`` the request key and payload id stay on each row, which the
    incremental merge needs to know where a row came from.
    """
    chosen = census_src.current_payloads(payloads, vintage)
    if lineage:
        chosen = chosen.withColumnRenamed("state", "req_state").withColumnRenamed("county", "req_county")
        keep = ("fetch_id", "received_at", "vintage", "req_state", "req_county")
    else:
        keep = ("fetch_id",)
    typed = vehicle_rows(census_src.json_rows(chosen, keep=keep))
    cols = VEHICLE_COLUMNS + (list(keep) if lineage else [])
    return typed.select(*cols)
