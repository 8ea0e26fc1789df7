"""In-place refreshes of stored tables: county payload merges, one-feed replacement,
and coverage updates limited to tracts near changed stops.

Vehicles and frequent stops are Parquet folders partitioned by the unit of
replacement (county request, feed).  A refresh computes the new rows of the
affected units, writes them elsewhere first (so the write never reads the folder
it replaces) and overwrites only those partitions; every other partition's files
stay as they were.  Coverage is stored in versions: a refresh adds the rows of
affected tracts, and readers take each tract's latest row.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapatlas import defaults, storage
from gapatlas.operators import census, coverage, schedule
from gapatlas.operators.overlay import tracts_near
from gapatlas.sources import census as census_src
from gapatlas.sources import tables

VEHICLE_STORE_SCHEMA = (
    "GEOID string, NAME string, total_households bigint, zero_veh_households bigint, pct_zero_veh double, "
    "no_tracts boolean, fetch_id bigint, received_at timestamp, vintage int, req_state string, req_county string"
)
VEHICLE_PARTS = ["vintage", "req_state", "req_county"]


def _dynamic_overwrite(df: DataFrame, path: str, parts: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def _overwrite_all(df: DataFrame, path: str, parts: list[str]) -> None:
    """Replaces the whole store, partitions that the new rows don't have included."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*parts).parquet(path)


# ---------------------------------------------------------------- vehicle table merge


def write_vehicle_store(payloads: DataFrame, path: str, vintage: int = defaults.VINTAGE) -> None:
    rows = census.vehicle_table(payloads, vintage, lineage=True)
    _overwrite_all(rows, path, VEHICLE_PARTS)


def read_vehicle_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored tract rows."""
    return _vehicle_store(spark, path).where("no_tracts IS NULL").drop("no_tracts")


def _vehicle_store(spark: SparkSession, path: str) -> DataFrame:
    """All stored rows: those of tracts, and one with ``no_tracts`` for each county whose latest payload lists none."""
    return spark.read.schema(VEHICLE_STORE_SCHEMA).option("basePath", path).parquet(path)


def merge_payloads(spark: SparkSession, path: str, later: DataFrame, vintage: int = defaults.VINTAGE) -> int:
    """Replace the rows of every county whose latest valid payload is in ``later``.

    A payload without tracts leaves its county without any.
    Returns the number of counties replaced.  Merging the same batch again
    finds nothing newer and writes nothing.
    """
    current = _vehicle_store(spark, path).select(
        "vintage", "req_state", "req_county", F.col("fetch_id").alias("cur_id"), F.col("received_at").alias("cur_at")
    ).distinct()
    winners = census_src.current_payloads(later, vintage).withColumnRenamed("state", "req_state").withColumnRenamed("county", "req_county")
    newer = winners.join(current, VEHICLE_PARTS, "left").filter(
        F.col("cur_id").isNull()
        | (F.col("received_at") > F.col("cur_at"))
        | ((F.col("received_at") == F.col("cur_at")) & (F.col("fetch_id") > F.col("cur_id")))
    ).drop("cur_id", "cur_at")
    keep = ("fetch_id", "received_at", "vintage", "req_state", "req_county")
    rows = census.vehicle_rows(census_src.json_rows(newer, keep=keep)).select(*census.VEHICLE_COLUMNS, *keep)
    empty = newer.select(*keep, F.lit(True).alias("no_tracts")).join(rows.select(*VEHICLE_PARTS).distinct(), VEHICLE_PARTS, "left_anti")
    rows = storage.stage_table(rows.unionByName(empty, allowMissingColumns=True), "merged-vehicles")
    replaced = rows.select(*VEHICLE_PARTS).distinct().count()
    if replaced:
        _dynamic_overwrite(rows, path, VEHICLE_PARTS)
    return replaced


# ---------------------------------------------------------------- one feed's frequent stops


FREQUENT_STORE_SCHEMA = (
    "stop_id string, stop_lat double, stop_lon double, min_headway_sec bigint, min_headway_min double, "
    "x double, y double, feed string"
)
FREQUENT_STORE_COLUMNS = ["stop_id", "stop_lat", "stop_lon", "min_headway_sec", "min_headway_min", "x", "y"]


def write_frequent_store(frequent: DataFrame, path: str) -> None:
    _overwrite_all(frequent.select("feed", *FREQUENT_STORE_COLUMNS), path, ["feed"])


def replace_feed(spark: SparkSession, data_dir: str, path: str, feed: str) -> None:
    """Recompute one feed's frequent stops and overwrite only that feed's partition."""
    stops, trips, stop_times = (tables.gtfs_stops(spark, data_dir), tables.gtfs_trips(spark, data_dir),
                                tables.gtfs_stop_times(spark, data_dir))
    fresh = schedule.high_frequency_stops(stops, stop_times, trips, feeds=[feed])
    fresh.select(*FREQUENT_STORE_COLUMNS).write.mode("overwrite").parquet(f"{path}/feed={quote(feed, safe=' ')}")


def read_frequent_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored frequent stops; feed names are text, also those that look like numbers."""
    return spark.read.schema(FREQUENT_STORE_SCHEMA).parquet(path)


# ---------------------------------------------------------------- coverage update

COVERAGE_STORE_COLUMNS = ["GEOID", "area_ft2", "area_sqmi", "desert_ft2", "desert_area_sqmi", "pct_desert_area"]


def write_coverage_store(tracts: DataFrame, stops: DataFrame, path: str) -> None:
    """The first version of a store, with all tracts; replaces earlier ones."""
    cov = coverage.tract_coverage(tracts, stops).select(*COVERAGE_STORE_COLUMNS)
    _overwrite_all(cov.withColumn("version", F.lit(0)), path, ["version"])


def read_coverage_store(spark: SparkSession, path: str) -> DataFrame:
    """Each tract as of the latest version that has it."""
    latest = F.max_by(F.struct(*COVERAGE_STORE_COLUMNS[1:]), "version").alias("row")
    return spark.read.parquet(path).groupBy("GEOID").agg(latest).select("GEOID", "row.*")


def changed_stops(old: DataFrame, new: DataFrame) -> DataFrame:
    """Positions of stops added, removed or moved between two frequent-stop sets (old and new positions)."""
    o = old.select("feed", "stop_id", F.col("x").alias("ox"), F.col("y").alias("oy"))
    n = new.select("feed", "stop_id", F.col("x").alias("nx"), F.col("y").alias("ny"))
    j = o.join(n, ["feed", "stop_id"], "full").filter(
        F.col("ox").isNull() | F.col("nx").isNull() | (F.col("ox") != F.col("nx")) | (F.col("oy") != F.col("ny"))
    )
    pos = j.select("feed", "stop_id", F.col("ox").alias("x"), F.col("oy").alias("y")).unionByName(
        j.select("feed", "stop_id", F.col("nx").alias("x"), F.col("ny").alias("y"))
    )
    return pos.filter(F.col("x").isNotNull())


def update_coverage(spark: SparkSession, path: str, tracts: DataFrame, old_stops: DataFrame, new_stops: DataFrame,
                    radius: float = defaults.BUFFER_RADIUS_FT) -> int:
    """Recompute only tracts near changed stops and add their rows as a new version; returns tracts recomputed."""
    affected = storage.stage_table(tracts_near(tracts, changed_stops(old_stops, new_stops), radius), "affected-tracts")
    n = affected.count()
    if n:
        fresh = coverage.tract_coverage(tracts.join(affected, "GEOID", "left_semi"), new_stops, radius).select(*COVERAGE_STORE_COLUMNS)
        version = spark.read.parquet(path).agg(F.max("version")).first()[0] + 1
        storage.write_parquet(fresh, f"{path}/version={version}")
    return n
