"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the raw tables (census payloads, tract shapes, GTFS stops,
trips and stop times) as Parquet.  Jobs that produce a stage table write it
under the shared work folder (``spark.checkpoint.dir``) and return what was
written, read back.  Every job runs over the whole input tables.  Jobs that need
census figures or boundaries take a ``vintage``, and those that build on the staged
analysis take its ``params``, which also hold counties, headway limit and radius.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapatlas import defaults, storage
from gapatlas.functions import geometry as geo
from gapatlas.functions.numeric import DECIMAL_TEXT, round_half_even, strict_decimal, trim_space
from gapatlas.functions.projection import CA_ZONE5_FT
from gapatlas.operators import census, coverage, graph, marginal, nearest, overlay, report, schedule, tracts
from gapatlas.plans import pipeline
from gapatlas.sources import boundaries, geo_io, gtfs, tables
from gapatlas.sources import census as census_src

#: Both vintages of 2022, all counties and feeds, and the usual limits.
BASE = pipeline.Params()
#: The study county today, with earlier vintages, and under a stricter idea of good transit.
SCENARIOS = {
    "base": pipeline.Params(counties=defaults.STUDY_COUNTIES),
    "earlier": pipeline.Params(counties=defaults.STUDY_COUNTIES, vintage=2021, boundary_vintage=2020),
    "strict": pipeline.Params(counties=defaults.STUDY_COUNTIES, limit_min=10.0, radius_ft=1320.0),
}

# ---------------------------------------------------------------- shared plans


def _payloads(spark, d):
    return tables.census_payloads(spark, d)


def _gtfs(spark, d):
    return tables.gtfs_stops(spark, d), tables.gtfs_trips(spark, d), tables.gtfs_stop_times(spark, d)


def _json_rows(spark, d) -> DataFrame:
    checked = census_src.payload_check(_payloads(spark, d))
    return census_src.json_rows(checked.filter(F.col("verdict") == census_src.VERDICT_OK))


def _vehicles(spark, d, vintage=defaults.VINTAGE) -> DataFrame:
    return census.vehicle_table(_payloads(spark, d), vintage)


def _tract_table(spark, d, vintage=defaults.VINTAGE) -> DataFrame:
    return boundaries.tract_table(tables.tract_shapes(spark, d), vintage)


def _peak(spark, d) -> DataFrame:
    _, trips, stop_times = _gtfs(spark, d)
    return schedule.peak_arrivals(stop_times, trips)


def _frequent_stops(spark, d, feeds=None) -> DataFrame:
    stops, trips, stop_times = _gtfs(spark, d)
    return schedule.high_frequency_stops(stops, stop_times, trips, feeds=feeds)


def _located(stops: DataFrame, chosen: DataFrame) -> DataFrame:
    """Feed, stop_id and projected position of the chosen stops, written once."""
    x, y = CA_ZONE5_FT.columns(F.col("stop_lon"), F.col("stop_lat"))
    records = schedule.frequent_stop_records(stops, chosen, extra=())
    return storage.stage_table(records.select("feed", "stop_id", x.alias("x"), y.alias("y")), "located-stops")


def _stage_tables(spark, d, params=BASE) -> pipeline.Stages:
    """Stage tables of a fresh analysis run; later calls reuse what is written."""
    return pipeline.Stages(spark, d, storage.fresh_dir(spark, "analysis"), params)


def _coverage(spark, d, params: pipeline.Params = BASE) -> DataFrame:
    return _stage_tables(spark, d, params).coverage()


# ---------------------------------------------------------------- census


def census_payload_check(spark: SparkSession, d: str) -> DataFrame:
    """Every landed census response labelled usable or rejected, and whether a later answer supersedes it."""
    return census_src.payload_check(_payloads(spark, d)).select(
        "fetch_id", "vintage", "state", "county", "verdict", "superseded"
    )


def census_json_scan(spark: SparkSession, d: str) -> DataFrame:
    """Usable payload bodies exploded to one text row per tract, columns matched by header name."""
    return _json_rows(spark, d)


def estimate_coerce(spark: SparkSession, d: str) -> DataFrame:
    """Census estimate texts as numbers; anything that is not a plain number becomes NULL."""
    return census.coerce_estimates(_json_rows(spark, d))


def geoid_concat(spark: SparkSession, d: str) -> DataFrame:
    """Tract key of each census row from its state, county and tract codes."""
    return _json_rows(spark, d).select("fetch_id", "row_number", census.geoid(F.col("state"), F.col("county"), F.col("tract")).alias("GEOID"))


def zero_vehicle_households(spark: SparkSession, d: str) -> DataFrame:
    """Owner plus renter households without a vehicle per census row; a missing part counts 0."""
    est = census.coerce_estimates(_json_rows(spark, d))
    return est.select("fetch_id", "row_number", census.zero_vehicle(F.col("owner_zero"), F.col("renter_zero")).alias("zero_veh"))


def pct_zero_vehicle(spark: SparkSession, d: str) -> DataFrame:
    """Share of households without a vehicle per census row, percent to two decimals."""
    est = census.coerce_estimates(_json_rows(spark, d))
    zero = census.zero_vehicle(F.col("owner_zero"), F.col("renter_zero"))
    return est.select("fetch_id", "row_number", census.share_pct(zero, F.col("total")).alias("pct_zero_veh"))


def vehicle_table(spark: SparkSession, d: str, vintage: int = defaults.VINTAGE) -> DataFrame:
    """Vehicle access per tract from the current payloads, saved as a CSV table and read back."""
    out = storage.fresh_dir(spark, "vehicles")
    pipeline.write_csv(_vehicles(spark, d, vintage), out)
    return pipeline.read_csv(spark, out, pipeline.VEHICLE_SCHEMA)


def acs_csv_scan(spark: SparkSession, d: str) -> DataFrame:
    """The saved vehicle CSV read back with tract keys kept as text."""
    return vehicle_table(spark, d)


def census_validation_report(spark: SparkSession, d: str, vintage: int = defaults.VINTAGE) -> DataFrame:
    """Per county, how well census rows and tract boundaries of a vintage fit together."""
    payloads = _payloads(spark, d).where(F.col("vintage") == vintage)
    rejected = payloads.groupBy(F.concat("state", "county").alias("county_fips")).agg(
        F.count_if(census_src.verdict(F.col("status"), F.col("body")) != census_src.VERDICT_OK).alias("rejected_payloads"))
    negative = (F.col("total_households") < 0) | (F.col("zero_veh_households") < 0)
    counted = _vehicles(spark, d, vintage).where("GEOID IS NOT NULL").groupBy("GEOID").agg(
        F.count("pct_zero_veh").alias("shares"), F.max(F.coalesce(negative, F.lit(False))).alias("negative"))
    bounded = _tract_table(spark, d, vintage).where("GEOID IS NOT NULL").select("GEOID", F.lit(True).alias("bounded")).distinct()
    both = counted.join(bounded, "GEOID", "full")
    known, drawn = F.col("shares").isNotNull(), F.col("bounded").isNotNull()
    fit = both.groupBy(F.left("GEOID", F.lit(5)).alias("county_fips")).agg(
        F.count_if(known & drawn).alias("matched"), F.count_if(known & ~drawn).alias("census_only"),
        F.count_if(~known & drawn).alias("boundary_only"),
        F.count_if(drawn & (F.col("shares") == 0)).alias("no_share"), F.count_if(F.col("negative")).alias("negative_counts"))
    counts = ("rejected_payloads", "matched", "census_only", "boundary_only", "no_share", "negative_counts")
    return rejected.join(fit, "county_fips", "full").select("county_fips", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def tract_row_count(spark: SparkSession, d: str) -> DataFrame:
    """Data rows of the payload each request key would use."""
    return census_src.payload_row_counts(_payloads(spark, d))


def vehicle_vintage_change(spark: SparkSession, d: str, old: int = 2021, new: int = 2022) -> DataFrame:
    """Change of each tract's zero-vehicle share between two census vintages."""
    a = _vehicles(spark, d, old).select("GEOID", F.col("pct_zero_veh").alias("pct_old"), F.col("total_households").alias("households_old"))
    b = _vehicles(spark, d, new).select("GEOID", F.col("pct_zero_veh").alias("pct_new"), F.col("total_households").alias("households_new"))
    j = a.join(b, "GEOID", "full")
    return j.select(
        "GEOID", "pct_old", "pct_new", "households_old", "households_new",
        round_half_even(F.col("pct_new") - F.col("pct_old"), 2).alias("change_pct_points"),
    )


def vehicle_table_stream(spark: SparkSession, d: str) -> DataFrame:
    """Vehicle table maintained from census payloads read as a stream."""
    from gapatlas.streaming import vehicles_stream

    return vehicles_stream.run_to_end(spark, d, storage.fresh_dir(spark, "vehicle_stream"))


# ---------------------------------------------------------------- boundaries


def tract_boundary_ingest(spark: SparkSession, d: str, vintage: int = defaults.VINTAGE) -> DataFrame:
    """One cleaned boundary row per tract of the vintage, saved with geometry and srid."""
    out = storage.fresh_dir(spark, "tracts")
    storage.write_parquet(_tract_table(spark, d, vintage), out)
    return spark.read.parquet(out).drop("geometry")


def county_filter(spark: SparkSession, d: str) -> DataFrame:
    """Boundary rows of the study counties, repeats kept."""
    return boundaries.county_rows(tables.tract_shapes(spark, d)).select("GEOID", "vintage", "STATEFP", "COUNTYFP")


def geoid_zero_pad(spark: SparkSession, d: str) -> DataFrame:
    """Raw boundary keys with their zero-padded form."""
    return boundaries.padded_keys(tables.tract_shapes(spark, d))


def tract_boundary_changes(spark: SparkSession, d: str) -> DataFrame:
    """Tracts added, removed, reshaped or kept between two boundary vintages."""
    return boundaries.boundary_changes(tables.tract_shapes(spark, d))


def tract_exclusion(spark: SparkSession, d: str, vintage: int = defaults.VINTAGE) -> DataFrame:
    """Tract table without the offshore island tracts."""
    return report.exclude_tracts(_tract_table(spark, d, vintage)).select("GEOID", "COUNTYFP")


def geo_table_sink(spark: SparkSession, d: str, vintage: int = defaults.VINTAGE) -> DataFrame:
    """Tract table saved with geometry, srid and bounding boxes; the saved rows read back."""
    out = storage.fresh_dir(spark, "geo_sink")
    geo_io.write_geo_table(_tract_table(spark, d, vintage), out)
    return spark.read.parquet(out).select("GEOID", "srid", "min_x", "min_y", "max_x", "max_y")


def geo_table_scan(spark: SparkSession, d: str, vintage: int = defaults.VINTAGE) -> DataFrame:
    """A saved geo table read back with its coordinate system checked."""
    out = storage.fresh_dir(spark, "geo_sink")
    geo_io.write_geo_table(_tract_table(spark, d, vintage), out)
    t = geo_io.read_geo_table(spark, out)
    return t.select("GEOID", "srid", geo.part_count(F.col("geometry")).cast("int").alias("parts"),
                    geo.vertex_count(F.col("geometry")).cast("int").alias("vertices"))


# ---------------------------------------------------------------- timetables


def gtfs_feed_scan(spark: SparkSession, d: str) -> DataFrame:
    """Rows per feed in the stop, trip and stop-time tables; fails when no feed has stops."""
    stops, trips, stop_times = _gtfs(spark, d)
    return gtfs.feed_inventory(stops, trips, stop_times)


def gtfs_feed_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Typed, de-duplicated stop times, saved with a quarantine of malformed rows."""
    _, _, stop_times = _gtfs(spark, d)
    typed, quarantine = gtfs.split_stop_times(stop_times)
    out = storage.fresh_dir(spark, "stop_times")
    storage.write_parquet(quarantine, f"{out}/quarantine")
    storage.write_parquet(typed, f"{out}/typed")
    return spark.read.parquet(f"{out}/typed").select("feed", "trip_id", "stop_sequence", "stop_id", "arrival_sec", "departure_sec")


def gtfs_time_seconds(spark: SparkSession, d: str) -> DataFrame:
    """Every distinct arrival text with its seconds after midnight and validity."""
    return gtfs.clock_texts(tables.gtfs_stop_times(spark, d))


def gtfs_validation_report(spark: SparkSession, d: str) -> DataFrame:
    """Data-quality counts per feed."""
    stops, trips, stop_times = _gtfs(spark, d)
    return gtfs.validation_report(stops, trips, stop_times)


def hourly_arrival_profile(spark: SparkSession, d: str) -> DataFrame:
    """Arrivals, stops and trips per service hour and feed, hours past 23 kept."""
    typed = gtfs.typed_stop_times(tables.gtfs_stop_times(spark, d)).filter(F.col("arrival_sec").isNotNull())
    return typed.groupBy("feed", F.floor(F.col("arrival_sec") / 3600).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.countDistinct("stop_id").alias("stops"), F.countDistinct("trip_id").alias("trips")
    )


def stop_trip_count_approx(spark: SparkSession, d: str) -> DataFrame:
    """Approximate distinct trips per stop (mergeable sketch, one pass) and exact row counts."""
    st = tables.gtfs_stop_times(spark, d)
    return st.groupBy("feed", "stop_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", 14)).cast("bigint").alias("trips_approx"),
        F.count(F.lit(1)).alias("rows"),
    )


def stop_trip_count_exact(spark: SparkSession, d: str) -> DataFrame:
    """Exact distinct trips per stop beside the one-pass estimate, with its error in percent.

    Distinct (stop, trip) rows are made first, so the trips of a busy stop are spread over tasks.
    """
    each = tables.gtfs_stop_times(spark, d).select("feed", "stop_id", "trip_id").distinct()
    exact = each.groupBy("feed", "stop_id").agg(F.count("trip_id").alias("trips"))
    return exact.join(stop_trip_count_approx(spark, d), ["feed", "stop_id"]).select(
        "feed", "stop_id", "trips", "trips_approx",
        ((F.col("trips_approx") - F.col("trips")) / F.col("trips") * 100).alias("error_pct"))


def peak_window_filter(spark: SparkSession, d: str) -> DataFrame:
    """Stop times of known trips arriving in a peak window."""
    return _peak(spark, d)


def stop_time_route_join(spark: SparkSession, d: str) -> DataFrame:
    """Typed stop times with the route of their trip."""
    _, trips, stop_times = _gtfs(spark, d)
    return schedule.stop_time_routes(stop_times, trips)


def arrival_headway(spark: SparkSession, d: str) -> DataFrame:
    """Each peak arrival with the time since the previous one of its route at its stop."""
    return schedule.arrival_headways(_peak(spark, d))


def arrival_order(spark: SparkSession, d: str) -> DataFrame:
    """Peak arrivals numbered in stop, route and time order."""
    return schedule.arrival_positions(_peak(spark, d))


def stop_min_headway(spark: SparkSession, d: str) -> DataFrame:
    """Best peak headway of each stop over its routes."""
    return schedule.stop_min_headways(_peak(spark, d))


def route_stop_headways(spark: SparkSession, d: str) -> DataFrame:
    """Peak arrivals and best headway of each route at each stop."""
    return schedule.route_min_headways(_peak(spark, d))


def headway_minutes(spark: SparkSession, d: str) -> DataFrame:
    """Distinct headways in minutes, flagged when within the frequent limit, with their use counts."""
    hw = schedule.arrival_headways(_peak(spark, d)).filter(F.col("headway_sec").isNotNull())
    counts = hw.groupBy("headway_sec").agg(F.count(F.lit(1)).alias("uses"))
    minutes = schedule.headway_minutes(F.col("headway_sec"))
    return counts.select(
        "headway_sec", minutes.alias("headway_min"), (minutes <= F.lit(defaults.FREQUENT_MINUTES)).alias("frequent"), "uses"
    )


def high_frequency_filter(spark: SparkSession, d: str) -> DataFrame:
    """Stops whose rounded best peak headway is within 15 minutes."""
    return schedule.frequent_filter(schedule.stop_min_headways(_peak(spark, d))).select("feed", "stop_id", "min_headway_min")


def frequent_stop_semi_join(spark: SparkSession, d: str) -> DataFrame:
    """Stop records of frequent stops with numeric coordinates."""
    stops, _, _ = _gtfs(spark, d)
    frequent = schedule.frequent_filter(schedule.stop_min_headways(_peak(spark, d)))
    return schedule.frequent_stop_records(stops, frequent, extra=())


def stop_headway_join(spark: SparkSession, d: str) -> DataFrame:
    """Frequent stop records with their best headway in seconds and minutes."""
    stops, _, _ = _gtfs(spark, d)
    frequent = schedule.frequent_filter(schedule.stop_min_headways(_peak(spark, d)))
    return schedule.frequent_stop_records(stops, frequent).drop("stop_name")


def high_frequency_stops(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """Frequent stops with headway and projected position, saved as a stage table (srid 2229)."""
    return _stage_tables(spark, d, params).frequent_stops().drop("srid")


def gtfs_calendar_frequency(spark: SparkSession, d: str, limit_min: float = defaults.FREQUENT_MINUTES) -> DataFrame:
    """Frequent stops of each service date, so that weekday and weekend trips are not pooled."""
    stops, trips, stop_times = _gtfs(spark, d)
    dates = gtfs.service_dates(tables.table(spark, d, "gtfs_calendar"))
    return schedule.frequent_stops_by_date(stops, stop_times, trips, dates, limit_min)


def text_feed_frequent_stops(spark: SparkSession, folders: dict[str, str], limit_min: float = defaults.FREQUENT_MINUTES) -> DataFrame:
    """Frequent stops of timetable feeds given as folders of text files, by feed name."""
    t = gtfs.read_text_feeds(spark, folders)
    gtfs.warn_without_stops(gtfs.feeds_with_stops(t["stops"]), folders)
    frequent = schedule.frequent_filter(schedule.stop_min_headways(schedule.peak_arrivals(t["stop_times"], t["trips"])), limit_min)
    return schedule.frequent_stop_records(t["stops"], frequent)


def headway_threshold_sweep(spark: SparkSession, d: str, limits=(5, 10, 15, 20, 30)) -> DataFrame:
    """Frequent stops per feed under several headway limits."""
    stop_min = schedule.stop_min_headways(_peak(spark, d))
    per = stop_min.groupBy("feed").agg(
        *[F.count_if(F.col("min_headway_min") <= F.lit(float(v))).alias(f"l{v}") for v in limits]
    )
    stacked = per.select(
        "feed",
        F.explode(F.array(*[F.struct(F.lit(int(v)).alias("limit_min"), F.col(f"l{v}").alias("stops")) for v in limits])).alias("s"),
    )
    return stacked.select("feed", F.col("s.limit_min").alias("limit_min"), F.col("s.stops").cast("bigint").alias("stops"))


def peak_arrival_counts(spark: SparkSession, d: str) -> DataFrame:
    """Morning and evening peak arrivals per stop."""
    peak = _peak(spark, d)
    am_lo, am_hi = defaults.PEAK_WINDOWS[0]
    pm_lo, pm_hi = defaults.PEAK_WINDOWS[1]
    agg = peak.groupBy("feed", "stop_id").agg(
        F.count_if(F.col("arrival_sec").between(am_lo, am_hi)).alias("am"),
        F.count_if(F.col("arrival_sec").between(pm_lo, pm_hi)).alias("pm"),
    )
    return agg.withColumn("total", F.col("am") + F.col("pm"))


def peak_headway_quantiles(spark: SparkSession, d: str, qs=(0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Deciles and quartiles of peak headways per feed from a one-pass quantile sketch."""
    hw = schedule.arrival_headways(_peak(spark, d)).filter(F.col("headway_sec").isNotNull())
    agg = hw.groupBy("feed").agg(
        F.percentile_approx("headway_sec", list(qs), 10000).alias("v"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        "feed",
        F.posexplode("v").alias("i", "headway_sec"),
        "n",
    ).select("feed", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
             F.col("headway_sec").cast("bigint"), "n")


def stop_coordinate_cast(spark: SparkSession, d: str) -> DataFrame:
    """Stop coordinates as numbers for stops proper (not stations or entrances); junk fails."""
    stops = tables.gtfs_stops(spark, d)
    used = stops.filter(F.col("location_type").isNull() | (F.col("location_type") == "0"))
    return used.select("feed", "stop_id", strict_decimal("stop_lat", "stop_lat").alias("lat"),
                       strict_decimal("stop_lon", "stop_lon").alias("lon"))


def stop_points(spark: SparkSession, d: str) -> DataFrame:
    """Longitude/latitude points of stops whose coordinates are numbers (srid 4326)."""
    stops = tables.gtfs_stops(spark, d)
    lat, lon = trim_space("stop_lat"), trim_space("stop_lon")
    ok = stops.filter(lat.rlike(DECIMAL_TEXT) & lon.rlike(DECIMAL_TEXT))
    return ok.select("feed", "stop_id", lon.cast("double").alias("x"), lat.cast("double").alias("y"),
                     F.lit(defaults.SRID_WGS84).alias("srid"))


def project_stops(spark: SparkSession, d: str) -> DataFrame:
    """Stops placed in state-plane feet."""
    c = stop_coordinate_cast(spark, d).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    x, y = CA_ZONE5_FT.columns(F.col("lon"), F.col("lat"))
    return c.select("feed", "stop_id", x.alias("x"), y.alias("y"))


# ---------------------------------------------------------------- tracts and geometry


def project_tracts(spark: SparkSession, d: str, vintage: int = defaults.VINTAGE) -> DataFrame:
    """Tract boundaries projected to state-plane feet, saved with srid 2229."""
    t = tracts.project_tracts(_tract_table(spark, d, vintage))
    out = storage.fresh_dir(spark, "projected_tracts")
    geo_io.write_geo_table(t, out)
    return spark.read.parquet(out).select(
        "GEOID", geo.vertex_count(F.col("geometry")).cast("int").alias("vertices"), "min_x", "min_y", "max_x", "max_y"
    )


def tract_area(spark: SparkSession, d: str, vintage: int = defaults.VINTAGE) -> DataFrame:
    """Planar area of each projected tract in square miles."""
    t = tracts.with_area(tracts.project_tracts(_tract_table(spark, d, vintage)))
    return t.select("GEOID", "area_sqmi")


def tract_demographics_join(spark: SparkSession, d: str, vintage: int = defaults.VINTAGE) -> DataFrame:
    """Every tract with census vehicle figures where they exist."""
    j = tracts.demographics_join(_tract_table(spark, d, vintage), _vehicles(spark, d, vintage))
    return j.select("GEOID", "NAME_tract", "NAME_census", "total_households", "zero_veh_households", "pct_zero_veh")


def tracts_with_vehicles(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """Projected tracts with need figures and area, saved as a stage table (srid 2229)."""
    return _stage_tables(spark, d, params).tracts().select(
        "GEOID", "COUNTYFP", "total_households", "zero_veh_households", "pct_zero_veh", "area_sqmi"
    )


def stop_buffers(spark: SparkSession, d: str) -> DataFrame:
    """Half-mile catchment polygon of each frequent stop, saved in state-plane feet."""
    hf = _frequent_stops(spark, d)
    poly = hf.select("feed", "stop_id", geo.regular_polygon(F.col("x"), F.col("y")).alias("geometry")).withColumn(
        "srid", F.lit(defaults.SRID_CA_ZONE5_FT)
    )
    out = storage.fresh_dir(spark, "stop_buffers")
    storage.write_parquet(poly, out)
    saved = spark.read.parquet(out)
    return saved.select(
        "feed", "stop_id", geo.vertex_count(F.col("geometry")).cast("int").alias("vertices"),
        round_half_even(geo.polygon_area(F.col("geometry")) / defaults.SQFT_PER_SQMI, 6).alias("area_sqmi"),
    )


def coverage_dissolve(spark: SparkSession, d: str) -> DataFrame:
    """Area within walking distance of any frequent stop, overlaps counted once."""
    hf = _frequent_stops(spark, d)
    return overlay.union_area(hf)


def tract_coverage(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """Desert area and share of every tract, saved with the tract geometry."""
    return _coverage(spark, d, params).select(
        "GEOID", "total_households", "zero_veh_households", "pct_zero_veh", "area_sqmi", "desert_area_sqmi", "pct_desert_area"
    )


def tract_coverage_difference(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """Uncovered part of every tract as polygons in state-plane feet, cut along the grid cells of the plan."""
    stages = _stage_tables(spark, d, params)
    parts = coverage.uncovered_parts(stages.tracts(), stages.frequent_stops(), *params.catchment)
    return parts.select(
        "GEOID", "ix", "iy", "geometry", F.lit(defaults.SRID_CA_ZONE5_FT).alias("srid"),
        round_half_even(F.col("area_ft2") / defaults.SQFT_PER_SQMI, 6).alias("area_sqmi"),
    )


def tract_coverage_difference_areas(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """Uncovered square miles of every tract, measured on its saved uncovered polygons."""
    stages = _stage_tables(spark, d, params)
    parts = storage.stage_table(coverage.uncovered_parts(stages.tracts(), stages.frequent_stops(), *params.catchment)
                                .select("GEOID", "ix", "iy", "geometry"), "uncovered-polygons")
    measured = parts.groupBy("GEOID").agg(F.sum(geo.polygon_area(F.col("geometry"))).alias("ft2"))
    return stages.tracts().select("GEOID").join(measured, "GEOID", "left").select(
        "GEOID", round_half_even(F.coalesce("ft2", F.lit(0.0)) / defaults.SQFT_PER_SQMI, 4).alias("uncovered_sqmi"))


def desert_area(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """Uncovered square miles of tracts with any uncovered part left."""
    return _coverage(spark, d, params).filter(F.col("desert_ft2") > 0).select("GEOID", "desert_area_sqmi")


def mean_desert_pct(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """Unweighted mean desert share over all tracts, islands included."""
    return _coverage(spark, d, params).agg(
        F.avg("pct_desert_area").alias("mean_pct_desert"),
        F.count(F.lit(1)).alias("tracts"),
        F.count_if(F.col("pct_desert_area").isNull()).alias("null_pct"),
    )


def buffer_radius_sweep(spark: SparkSession, d: str, radii=(1320, 2640, 5280), params: pipeline.Params = BASE) -> DataFrame:
    """Mean desert share and low-access tract count per walking radius."""
    stages = _stage_tables(spark, d, params)
    every = stages.tracts().select("GEOID", "area_ft2", "area_sqmi", F.explode(F.array(*[F.lit(float(r)) for r in radii])).alias("radius"))
    covered = coverage.covered_at_radii(stages.tracts(), stages.frequent_stops(), tuple(map(float, radii)))
    _, _, pct = coverage.desert_measures(F.col("area_ft2"), F.col("covered_ft2"), F.col("area_sqmi"))
    return every.join(covered, ["GEOID", "radius"], "left").groupBy(F.col("radius").cast("int").alias("radius_ft")).agg(
        F.avg(pct).alias("mean_pct_desert"), F.count_if(pct > F.lit(defaults.LOW_ACCESS_PCT)).alias("low_access_tracts"))


def tract_buffer_spatial_join(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """(tract, frequent stop) pairs whose catchment shares area with the tract, with that area."""
    stages = _stage_tables(spark, d, params)
    pairs = overlay.tract_stop_overlaps(stages.tracts(), stages.frequent_stops(), *params.catchment)
    return pairs.filter(F.col("overlap_ft2") / defaults.SQFT_PER_SQMI > 1e-6).select(
        "GEOID", "feed", "stop_id", round_half_even(F.col("overlap_ft2") / defaults.SQFT_PER_SQMI, 4).alias("overlap_sqmi")
    )


def stop_catchment_households(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """Households within each frequent stop's catchment, spread evenly over tract area."""
    stages = _stage_tables(spark, d, params)
    return overlay.catchment_households(stages.tracts(), stages.frequent_stops(), *params.catchment)


def frequent_stop_counts_by_tract(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """Frequent stops inside (or on the boundary of) each tract, zero included."""
    stages = _stage_tables(spark, d, params)
    return overlay.stops_in_tracts(stages.tracts(), stages.frequent_stops())


def nearest_frequent_stop(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """Distance from each tract's centroid to its nearest frequent stop."""
    stages = _stage_tables(spark, d, params)
    return nearest.nearest_stop(stages.tracts(), stages.frequent_stops())


def frequent_zone_components(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """Frequent stops grouped into zones of transitively overlapping catchments."""
    hf = _stage_tables(spark, d, params).frequent_stops()
    return graph.stop_zones(hf, link_ft=2 * params.radius_ft)


def desert_tract_clusters(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """Neighbouring high-need, low-access tracts joined into contiguous desert areas."""
    stages = _stage_tables(spark, d, params)
    classified = stages.classified()
    desert = classified.filter(F.col("classification") == F.lit(defaults.CLASS_DESERT))
    return graph.tract_clusters(desert, link_ft=100.0)


# ---------------------------------------------------------------- report


def access_gap_summary(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """The whole analysis from raw inputs to the per-class summary."""
    return _stage_tables(spark, d, params).summary()


def access_gap_restart(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """The whole analysis, reusing complete stage tables of an earlier run over the same inputs."""
    return pipeline.run_analysis(spark, d, pipeline.restart_dir(spark, d, params), params)


def county_need_access_summary(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """The need/access summary per county."""
    return report.county_summary(_stage_tables(spark, d, params).classified())


def county_unserved_households(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """Zero-vehicle households beyond walking distance of frequent transit, per county."""
    cov = report.exclude_tracts(_coverage(spark, d, params))
    return report.county_unserved(cov)


def top_desert_tracts_by_county(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """Ten tracts per county with the most zero-vehicle households far from frequent transit."""
    cov = report.exclude_tracts(_coverage(spark, d, params))
    return report.top_unserved_by_county(cov, k=10)


def access_gap_scenarios(spark: SparkSession, d: str, scenarios: dict[str, pipeline.Params] = SCENARIOS) -> DataFrame:
    """The per-class summary under several settings, by default of the study county.

    All scenarios share peak windows and feeds. Frequent stops are found once, at the loosest
    headway limit; each scenario then keeps those within its own.
    """
    loosest = max(scenarios.values(), key=lambda p: p.limit_min)
    stops = pipeline.Stages(spark, d, storage.fresh_dir(spark, "scenarios"), loosest).frequent_stops()
    summaries = []
    for name, p in scenarios.items():
        t = pipeline.Stages(spark, d, storage.fresh_dir(spark, "scenarios"), p).tracts()
        covered = coverage.tract_coverage(t, schedule.frequent_filter(stops, p.limit_min), *p.catchment, p.cell_ft)
        summary = report.class_summary(report.classify(report.exclude_tracts(covered, p.excluded)))
        summaries.append(summary.select(F.lit(name).alias("scenario"), "*"))
    return reduce(DataFrame.unionByName, summaries)


def weekend_access_loss(spark: SparkSession, d: str, weekday: str = "2024-03-13", sunday: str = "2024-03-17",
                        params: pipeline.Params = BASE) -> DataFrame:
    """Desert share of each tract on a weekday and on a Sunday, and the zero-vehicle households that lose access.

    Households are spread evenly over a tract. The loss is negative where Sunday is better
    served, and NULL where a share or the number of households is unknown.
    """
    stops, trips, stop_times = _gtfs(spark, d)
    dates = gtfs.service_dates(tables.table(spark, d, "gtfs_calendar")).where(
        F.col("service_date").isin(dt.date.fromisoformat(weekday), dt.date.fromisoformat(sunday)))
    by_date = schedule.frequent_stops_by_date(stops, stop_times, trips, dates)
    x, y = CA_ZONE5_FT.columns(F.col("stop_lon"), F.col("stop_lat"))
    placed = storage.stage_table(
        schedule.frequent_stop_records(stops, by_date, extra=("service_date",)).select("service_date", x.alias("x"), y.alias("y")),
        "stops-by-date")
    t = _stage_tables(spark, d, params).tracts()

    def share(date: str, name: str) -> DataFrame:
        on_date = placed.where(F.col("service_date") == dt.date.fromisoformat(date))
        return coverage.tract_coverage(t, on_date, *params.catchment).select("GEOID", "zero_veh_households", F.col("pct_desert_area").alias(name))

    both = share(weekday, "pct_desert_weekday").join(share(sunday, "pct_desert_sunday").drop("zero_veh_households"), "GEOID")
    lost = F.col("zero_veh_households") * (F.col("pct_desert_sunday") - F.col("pct_desert_weekday")) / 100
    return both.select("GEOID", "pct_desert_weekday", "pct_desert_sunday",
                       F.when(F.col("zero_veh_households") >= 0, lost).alias("lost_zero_veh"))


def route_withdrawal_impact(spark: SparkSession, d: str, params: pipeline.Params = BASE) -> DataFrame:
    """The frequent stops of each route, and the households near them, that only this route serves frequently."""
    headways = storage.stage_table(schedule.route_min_headways(_peak(spark, d)), "route-headways")
    best = headways.groupBy("feed", "stop_id").agg(F.min("min_headway_min").alias("min_headway_min"))
    stops = _located(tables.gtfs_stops(spark, d), schedule.frequent_filter(best, params.limit_min))
    return marginal.route_withdrawal_impact(_stage_tables(spark, d, params).tracts(), stops, headways, params.limit_min, *params.catchment)


def stop_upgrade_gain(spark: SparkSession, d: str, service_date: str = "2024-03-17", params: pipeline.Params = BASE) -> DataFrame:
    """Households that would gain frequent transit on a date if a stop without it had it, for every stop with peak service."""
    stops, trips, stop_times = _gtfs(spark, d)
    peak = schedule.peak_arrivals(stop_times, trips, trip_columns=("route_id", "service_id"))
    # Neither frequencies nor candidates need a trip's identity, so few rows are kept.
    peak = storage.stage_table(peak.select("feed", "stop_id", "route_id", "service_id", "arrival_sec"), "peak-arrivals")
    dates = gtfs.service_dates(tables.table(spark, d, "gtfs_calendar")).where(F.col("service_date") == dt.date.fromisoformat(service_date))
    frequent = storage.stage_table(schedule.frequent_stops_by_date(stops, stop_times, trips, dates, params.limit_min, peak=peak).select("feed", "stop_id"), "frequent-stops")
    others = peak.select("feed", "stop_id").distinct().join(frequent, ["feed", "stop_id"], "left_anti")
    return marginal.stop_upgrade_gain(_stage_tables(spark, d, params).tracts(), _located(stops, frequent), _located(stops, others),
                                      *params.catchment)


def frequent_stops_stream(spark: SparkSession, d: str) -> DataFrame:
    """Frequent-stop table maintained from stop times read as a stream."""
    from gapatlas.streaming import frequent_stream

    return frequent_stream.run_to_end(spark, d, storage.fresh_dir(spark, "frequent_stream"))


