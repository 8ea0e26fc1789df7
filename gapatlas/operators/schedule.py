"""Peak-period service frequency from timetables.

A headway is the gap between consecutive peak arrivals of one route at one
stop.  Arrivals of all service days and both directions are pooled and no
calendar is read, so "frequent" is generous: one close pair of arrivals on one
route qualifies a stop.  Different routes are never compared, and the two peak
windows form one sequence (the first evening arrival measures from the last
morning one).

Plan shape.  Stop times are filtered to peak rows before any shuffle, then
exchanged once on (feed, trip_id), which serves both the de-duplication of
repeated rows and the join to trips.  The best headway per route is then taken
over the *distinct* arrival seconds of each (feed, stop, route) – a partial
aggregate that collapses any number of repeats at a hot stop into at most one
entry per second of the peak windows – so no collected set grows with the data.
Per-arrival headways need every row: they are sorted by stop and route in as
many tasks as the size of the timetable asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapatlas import defaults
from gapatlas.functions.numeric import round_half_even, strict_decimal
from gapatlas.sources.gtfs import dealt_by, distinct_by_trip, sized_tasks, split_stop_times, typed_rows
from gapatlas.storage import stage_table

GROUP = ["feed", "stop_id", "route_id"]


def in_windows(sec: Column, windows=defaults.PEAK_WINDOWS) -> Column:
    cond = F.lit(False)
    for lo, hi in windows:
        cond = cond | sec.between(lo, hi)
    return F.coalesce(cond, F.lit(False))


def headway_minutes(sec: Column) -> Column:
    return round_half_even(sec / 60.0, 1)


def peak_arrivals(stop_times: DataFrame, trips: DataFrame, windows=defaults.PEAK_WINDOWS,
                  feeds: list[str] | None = None, trip_columns: tuple[str, ...] = ("route_id",)) -> DataFrame:
    """Typed stop times of known trips arriving inside a peak window, with their route.

    Malformed rows are set aside (as in ingest) and repeated rows count once.
    ``route_id`` may be NULL when the trip has none.
    """
    if feeds is not None:
        stop_times = stop_times.filter(F.col("feed").isin(feeds))
        trips = trips.filter(F.col("feed").isin(feeds))
    rows = typed_rows(stop_times).filter(in_windows(F.col("arrival_sec"), windows))
    peak = distinct_by_trip(rows.select("feed", "trip_id", "stop_sequence", "stop_id", "arrival_sec"))
    trip_routes = trips.select("feed", "trip_id", *trip_columns)
    return peak.join(trip_routes, ["feed", "trip_id"], "inner").select(
        "feed", "trip_id", "stop_sequence", "stop_id", *trip_columns, "arrival_sec"
    )


def stop_time_routes(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Typed stop times with their trip's route; stop times of unknown trips drop out."""
    typed, _ = split_stop_times(stop_times)
    trip_routes = trips.select("feed", "trip_id", "route_id")
    return typed.join(trip_routes, ["feed", "trip_id"], "inner").select(
        "feed", "trip_id", "stop_sequence", "stop_id", "route_id", "arrival_sec"
    )


def arrival_headways(peak: DataFrame) -> DataFrame:
    """Every peak arrival with the time since the previous arrival of its route at its stop.

    Among arrivals at the same second, the first by (trip_id, stop_sequence)
    carries the gap to the previous second and the others 0.  Rows with a
    NULL route get NULL.  Arrivals cross the network once, and a task sorts only
    what it can hold, however large the timetable is.
    """
    in_order = Window.partitionBy(*GROUP).orderBy("arrival_sec", "trip_id", "stop_sequence")
    gap = F.col("arrival_sec") - F.lag("arrival_sec").over(in_order)
    headway = F.when(F.col("route_id").isNotNull(), gap)
    return dealt_by(peak, *GROUP).select(
        "feed", "trip_id", "stop_sequence", "stop_id", "route_id", "arrival_sec", headway.cast("bigint").alias("headway_sec")
    )


def _best_gap(arrivals: Column, secs: Column) -> Column:
    """Smallest gap between sorted distinct seconds, 0 if more arrivals than seconds, NULL for a single arrival."""
    gaps = F.zip_with(F.slice(secs, 2, F.greatest(F.size(secs) - 1, F.lit(1))), secs, lambda b, a: b - a)
    return F.when(arrivals > F.size(secs), F.lit(0)).when(F.size(secs) > 1, F.array_min(F.slice(gaps, 1, F.size(secs) - 1)))


def route_min_headways(peak: DataFrame) -> DataFrame:
    """Per (feed, stop, route): peak arrival count and smallest headway (0 when two share a second).

    One aggregation: the distinct arrival seconds of a key are collected as a
    set, combined map-side, so a key never holds more than one entry per second
    of the peak windows however many trips call; the smallest gap between
    neighbours of the sorted set is the best headway.
    """
    rows = peak.filter(F.col("route_id").isNotNull() & F.col("arrival_sec").isNotNull())
    per = rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("peak_arrivals"),
        F.array_sort(F.collect_set("arrival_sec")).alias("_secs"),
    )
    best = _best_gap(F.col("peak_arrivals"), F.col("_secs"))
    return per.select(
        *GROUP,
        F.col("peak_arrivals").cast("bigint"),
        best.cast("bigint").alias("min_headway_sec"),
        headway_minutes(best.cast("bigint")).alias("min_headway_min"),
    )


def stop_min_headways(peak: DataFrame) -> DataFrame:
    """Per (feed, stop) with a peak arrival on a known route: smallest headway over its routes."""
    return route_min_headways(peak).groupBy("feed", "stop_id").agg(F.min("min_headway_sec").alias("min_headway_sec")).select(
        "feed", "stop_id", "min_headway_sec", headway_minutes(F.col("min_headway_sec")).alias("min_headway_min")
    )


def frequent_filter(stop_min: DataFrame, limit_min: float = defaults.FREQUENT_MINUTES) -> DataFrame:
    """Stops whose rounded best headway is within the limit; NULL never qualifies."""
    return stop_min.filter(F.col("min_headway_min") <= F.lit(limit_min))


def frequent_stop_records(stops: DataFrame, frequent: DataFrame, extra=("min_headway_sec", "min_headway_min")) -> DataFrame:
    """Stop rows of frequent stops with numeric coordinates (junk text fails the job).

    (feed, stop_id) is unique in a stop table, so one inner join both picks
    the stops and attaches the headway columns in ``extra``.
    """
    picked = stops.select("feed", "stop_id", "stop_name", "stop_lat", "stop_lon").join(
        frequent.select("feed", "stop_id", *extra), ["feed", "stop_id"], "inner"
    )
    return picked.select(
        "feed",
        "stop_id",
        "stop_name",
        strict_decimal("stop_lat", "stop_lat").alias("stop_lat"),
        strict_decimal("stop_lon", "stop_lon").alias("stop_lon"),
        *extra,
    )


def high_frequency_stops(stops: DataFrame, stop_times: DataFrame, trips: DataFrame,
                         limit_min: float = defaults.FREQUENT_MINUTES, windows=defaults.PEAK_WINDOWS,
                         feeds: list[str] | None = None, projection=None) -> DataFrame:
    """Frequent stops with their best headway and projected position (x, y) in feet."""
    from gapatlas.functions.projection import CA_ZONE5_FT

    proj = projection or CA_ZONE5_FT
    if feeds is not None:
        stops = stops.filter(F.col("feed").isin(feeds))
    stop_min = stop_min_headways(peak_arrivals(stop_times, trips, windows, feeds))
    frequent = frequent_filter(stop_min, limit_min)
    joined = frequent_stop_records(stops, frequent)
    x, y = proj.columns(F.col("stop_lon"), F.col("stop_lat"))
    return joined.select(
        "feed", "stop_id", "stop_lat", "stop_lon", "min_headway_sec", "min_headway_min", x.alias("x"), y.alias("y")
    )


def _running_together(routes: DataFrame) -> DataFrame:
    """For each route at a stop, the sets of its services that run together, each with the ``timetables`` that have this set.

    ``routes`` holds ``services``, an array of structs with the ``timetables`` that include the service.
    """
    def runs(timetable: Column) -> Column:
        return F.transform("services", lambda s: F.array_contains(s["timetables"], timetable))

    timetables = F.array_distinct(F.flatten("services.timetables"))
    marked = routes.select("feed", "stop_id", "services", F.transform(
        timetables, lambda t: F.struct(t.alias("timetable"), runs(t).alias("runs"))).alias("marked"))
    sets = marked.select("*", F.explode(F.array_distinct("marked.runs")).alias("runs"))
    return sets.select("feed", "stop_id", F.filter("services", lambda s, i: F.get("runs", i)).alias("services"),
                       F.filter("marked", lambda m: m["runs"] == F.col("runs"))["timetable"].alias("timetables"))


def frequent_stops_by_date(stops: DataFrame, stop_times: DataFrame, trips: DataFrame, dates: DataFrame,
                           limit_min: float = defaults.FREQUENT_MINUTES, windows=defaults.PEAK_WINDOWS,
                           peak: DataFrame | None = None) -> DataFrame:
    """Frequent stops of each date, from the trips whose service runs on it (``dates``: feed, service_id, service_date).

    Dates with the same services share one timetable, named by the first of them. Arrivals are dealt by
    stop and route and gathered per service. A route has few of a feed's services, so most timetables
    are alike to it: its headway is taken once for each set of its services that run together, and
    arrivals are never copied for each timetable.
    ``peak`` can give the peak arrivals, with route_id and service_id, in place of ``stop_times`` and
    ``trips``.
    """
    by_date = dates.groupBy("feed", "service_date").agg(F.array_sort(F.collect_set("service_id")).alias("services"))
    timetables = stage_table(by_date.groupBy("feed", "services").agg(
        F.min("service_date").alias("timetable"), F.collect_list("service_date").alias("dates")), "timetables")
    if peak is None:
        peak = peak_arrivals(stop_times, trips, windows, trip_columns=("route_id", "service_id"))
    own = peak.where("route_id IS NOT NULL").select(*GROUP, "service_id", "arrival_sec")
    arrivals = dealt_by(own, *GROUP).groupBy(*GROUP, "service_id").agg(F.count(F.lit(1)).alias("arrivals"), F.collect_set("arrival_sec").alias("secs"))
    running = timetables.select("feed", "timetable", F.explode("services").alias("service_id")).groupBy("feed", "service_id").agg(
        F.collect_list("timetable").alias("timetables"))
    routes = arrivals.join(F.broadcast(running), ["feed", "service_id"]).groupBy(*GROUP).agg(  # one row for each service
        F.collect_list(F.struct("timetables", "arrivals", "secs")).alias("services"))
    per_route = _running_together(routes).select(
        "feed", "stop_id", "timetables", F.aggregate("services.arrivals", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("arrivals"),
        F.array_sort(F.array_distinct(F.flatten("services.secs"))).alias("secs"))
    gaps = per_route.select("feed", "stop_id", "timetables", _best_gap(F.col("arrivals"), F.col("secs")).cast("bigint").alias("min_headway_sec"))
    near = frequent_filter(gaps.withColumn("min_headway_min", headway_minutes(F.col("min_headway_sec"))), limit_min)
    frequent = near.select("*", F.explode("timetables").alias("timetable")).groupBy("feed", "timetable", "stop_id").agg(
        F.min("min_headway_sec").alias("min_headway_sec"), F.min("min_headway_min").alias("min_headway_min"))
    known = frequent.join(stops.select("feed", "stop_id"), ["feed", "stop_id"], "left_semi")
    return known.join(timetables.select("feed", "timetable", F.explode("dates").alias("service_date")), ["feed", "timetable"]).select(
        "feed", "service_date", "stop_id", "min_headway_sec", "min_headway_min")


def arrival_positions(peak: DataFrame) -> DataFrame:
    """Peak arrivals in (feed, stop_id, route_id NULLs last, arrival_sec) order, numbered from 1.

    Rows are dealt to sorted ranges, as many as the timetable's size asks for, and written once with their range and their place in it;
    the number of rows in earlier ranges is then added to each.
    """
    order = [F.col("feed").asc(), F.col("stop_id").asc(), F.col("route_id").asc_nulls_last(), F.col("arrival_sec").asc()]
    in_range = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = peak.select("feed", "stop_id", "route_id", "arrival_sec")
    ranged = stage_table(
        rows.repartitionByRange(sized_tasks(peak), *order).sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("range"), in_range.alias("place")), "arrival-order")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return ranged.join(F.broadcast(offsets), "range").select(  # one row for each range
        (F.col("before") + F.col("place") + 1).alias("position"), "feed", "stop_id", "route_id", "arrival_sec"
    )
