"""The whole analysis as restartable stages, each a table in the shared folder.

    census payloads --> vehicle table (CSV) --+
    tract boundaries -------------------------+--> projected tracts --+
    GTFS feeds --> frequent stops ------------------------------------+--> coverage --> summary (CSV)

Each stage reads its inputs (raw tables or earlier stage tables), builds one
lazy plan and writes it.  A stage table counts as complete only once its
commit marker exists; on a restart over the same output folder complete stages
are reused and any other stage is rewritten from scratch, so a partial table is
never read.  Reading stage tables back also cuts the lineage between stages.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gapatlas import defaults, storage
from gapatlas.operators import census, coverage, report, schedule, tracts
from gapatlas.sources import boundaries, gtfs, tables

log = logging.getLogger(__name__)

VEHICLE_SCHEMA = "GEOID string, NAME string, total_households bigint, zero_veh_households bigint, pct_zero_veh double"
SUMMARY_SCHEMA = (
    "classification string, tract_count bigint, total_households bigint, zero_veh_households bigint, "
    "pct_of_total_tracts double"
)
INPUT_TABLES = (tables.CENSUS_PAYLOADS, tables.TRACT_SHAPES, tables.GTFS_STOPS, tables.GTFS_TRIPS, tables.GTFS_STOP_TIMES)
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@dataclass(frozen=True)
class Params:
    vintage: int = defaults.VINTAGE
    boundary_vintage: int | None = None  # that of the census figures, if None
    radius_ft: float = defaults.BUFFER_RADIUS_FT
    segments: int = defaults.BUFFER_SEGMENTS
    limit_min: float = defaults.FREQUENT_MINUTES
    windows: tuple = defaults.PEAK_WINDOWS
    excluded: tuple = defaults.EXCLUDED_TRACTS
    counties: tuple | None = None
    cell_ft: float = coverage.CELL_FT
    feeds: tuple | None = field(default=None)

    @property
    def catchment(self) -> tuple[float, int]:
        return self.radius_ft, self.segments


def write_csv(df: DataFrame, path: str, sorted_by: str | None = None) -> None:
    """Save as CSV; with ``sorted_by``, as one file whose rows are in that order (for small reports)."""
    out = df.coalesce(1).sortWithinPartitions(sorted_by) if sorted_by else df
    w = out.write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        w = w.option(k, v)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    r = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        r = r.option(k, v)
    return r.csv(path)


def read_csv_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A single-file CSV report read back with ``line`` = 1 for the first data line.

    The report is one small file, read as one split, so row order is file order.
    """
    df = read_csv(spark, path, schema).coalesce(1)
    from pyspark.sql import Window

    with_id = df.withColumn("_i", F.monotonically_increasing_id())
    return with_id.select(F.row_number().over(Window.orderBy("_i")).cast("int").alias("line"), *df.columns)


class Stages:
    """Stage tables of one analysis under ``out_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str, params: Params = Params(), resume: bool = True):
        self.spark, self.data_dir, self.out_dir, self.p, self.resume = spark, data_dir, out_dir.rstrip("/"), params, resume
        self.ran: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def _stage(self, name: str, build, write) -> str:
        path = self.path(name)
        if self.resume and storage.is_complete(self.spark, path):
            log.info("stage %s is complete, reused", name)
            return path
        write(build(), path)
        self.ran.append(name)
        return path

    # Stage 1: census payloads -> vehicle table (CSV, GEOID as text).
    def vehicles(self) -> DataFrame:
        path = self._stage(
            "vehicles",
            lambda: census.vehicle_table(tables.census_payloads(self.spark, self.data_dir), self.p.vintage),
            write_csv,
        )
        return read_csv(self.spark, path, VEHICLE_SCHEMA)

    # Stage 2: tract boundaries + vehicles -> projected tracts with area (srid 2229).
    def tracts(self) -> DataFrame:
        def build():
            shapes = tables.tract_shapes(self.spark, self.data_dir)
            t = boundaries.tract_table(shapes, self.p.boundary_vintage or self.p.vintage, self.p.counties)
            return tracts.tracts_with_vehicles(t, self.vehicles())

        return self.spark.read.parquet(self._stage("tracts", build, storage.write_parquet))

    # Stage 3: timetables -> frequent stops with projected positions (srid 2229).
    def frequent_stops(self) -> DataFrame:
        stops, trips = tables.gtfs_stops(self.spark, self.data_dir), tables.gtfs_trips(self.spark, self.data_dir)
        names = Observation()

        def build():
            gtfs.feeds_with_stops(stops)  # fails before any work if there are none
            times = gtfs.noting_feeds(tables.gtfs_stop_times(self.spark, self.data_dir), names)
            hf = schedule.high_frequency_stops(stops, times, trips, self.p.limit_min, self.p.windows,
                                               list(self.p.feeds) if self.p.feeds else None)
            return hf.withColumn("srid", F.lit(defaults.SRID_CA_ZONE5_FT))

        def write(df: DataFrame, path: str) -> None:
            storage.write_parquet(df, path)
            gtfs.warn_without_stops(gtfs.feeds_with_stops(stops), [*names.get["feeds"], *gtfs.feed_names(trips)])

        return self.spark.read.parquet(self._stage("frequent_stops", build, write))

    # Stage 4: tracts + frequent stops -> desert share per tract (original tract geometry kept).
    def coverage(self) -> DataFrame:
        def build():
            return coverage.tract_coverage(self.tracts(), self.frequent_stops(), *self.p.catchment,
                                           self.p.cell_ft)

        return self.spark.read.parquet(self._stage("coverage", build, storage.write_parquet))

    def classified(self) -> DataFrame:
        return report.classify(report.exclude_tracts(self.coverage(), self.p.excluded))

    # Stage 5: the summary, one CSV file sorted by class.
    def summary(self) -> DataFrame:
        path = self._stage("summary", lambda: report.class_summary(self.classified()),
                           lambda df, p: write_csv(df, p, sorted_by="classification"))
        return read_csv(self.spark, path, SUMMARY_SCHEMA)


def restart_dir(spark: SparkSession, data_dir: str, params: Params = Params()) -> str:
    """The output folder of an analysis: the same for equal inputs and parameters, in any session.

    Names, sizes and times of the input files are part of it, so changed input starts afresh.
    """
    files = [storage.file_versions(spark, f"{data_dir.rstrip('/')}/{t}.parquet") for t in INPUT_TABLES]
    key = hashlib.sha1(repr((data_dir.rstrip("/"), params, files)).encode()).hexdigest()[:16]
    return f"{storage.shared_dir(spark)}/gapatlas/analysis-restart/{key}"


def run_analysis(spark: SparkSession, data_dir: str, out_dir: str, params: Params = Params(),
                 resume: bool = True) -> DataFrame:
    """Run (or resume) every stage and return the summary as written."""
    return Stages(spark, data_dir, out_dir, params, resume).summary()
