"""GTFS timetable tables: per-feed inventory, typing and validation.

Every field arrives as text.  Ids are compared as exact text and are only
unique within a feed, so ``feed`` is part of every key.  Service times are
``H:M:S`` with hours past 23 for trips after midnight; they never wrap.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gapatlas import storage
from gapatlas.functions.numeric import clock_is_valid, clock_seconds, trim_space

log = logging.getLogger(__name__)

STOP_TIME_KEY = ["feed", "trip_id", "stop_sequence"]
#: The columns of a feed's text files that the analysis reads.
FEED_FILES = {
    "stops": ["stop_id", "stop_name", "stop_lat", "stop_lon"],
    "trips": ["trip_id", "route_id", "service_id"],
    "stop_times": ["trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time"],
}
#: Bytes of stop-time files whose rows one task holds.
TASK_BYTES = 8 << 20
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def read_text_feeds(spark: SparkSession, folders: dict[str, str]) -> dict[str, DataFrame]:
    """``stops``, ``trips`` and ``stop_times`` of timetable feeds, from each feed's folder of text files.

    Every file is read under its own header, so the order of columns may differ; a column that a
    file lacks is NULL, and so is an empty field. All fields stay text. A folder without
    ``stops.txt`` gives no rows. Large files are split between tasks unless a field holds a line break.
    """
    def read(name: str, feed: str, folder: str) -> DataFrame:
        path = f"{folder.rstrip('/')}/{name}.txt"
        rows = spark.read.csv(path, header=True, quote='"', escape='"', multiLine=_needs_one_task(spark, path))
        there = [c for c in FEED_FILES[name] if c in rows.columns]
        return rows.select(F.lit(feed).alias("feed"), *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in there])

    used = {feed: folder for feed, folder in sorted(folders.items()) if storage.exists(spark, f"{folder.rstrip('/')}/stops.txt")}

    def whole(name: str) -> DataFrame:
        every = spark.createDataFrame([], ", ".join(f"{c} string" for c in ["feed", *FEED_FILES[name]]))
        return union_feeds([every, *[read(name, feed, folder) for feed, folder in used.items()]])

    return {name: whole(name) for name in FEED_FILES}


def _needs_one_task(spark: SparkSession, path: str) -> bool:
    """Whether a file, or any in a folder, has line breaks inside fields, or is too small to be split.

    A line that ends inside a field has an odd number of quotes. All lines of a large file are looked at
    in parallel, which needs no knowledge of where records begin.
    """
    largest = max((size for _, size, _ in storage.file_versions(spark, path)), default=0)
    if largest <= storage.split_bytes(spark):
        return True
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def service_dates(calendar: DataFrame) -> DataFrame:
    """``feed``, ``service_id`` and ``service_date`` for each date on which a service runs.

    A service runs from its start to its end date, on weekdays marked '1'. One with a date that
    is not eight digits, or not in the calendar, never runs.
    """
    def day(name: str) -> F.Column:
        dashed = F.regexp_replace(name, r"\A(\d{4})(\d{2})(\d{2})\z", "$1-$2-$3")
        return F.when(F.col(name).rlike(r"\A[0-9]{8}\z"), dashed.try_cast("date"))

    spans = calendar.select("feed", "service_id", F.array(*WEEKDAYS).alias("runs"), day("start_date").alias("start"),
                            day("end_date").alias("end")).where("start <= end")
    dates = spans.select("feed", "service_id", "runs", F.explode(F.sequence("start", "end")).alias("service_date"))
    return dates.where(F.get("runs", F.weekday("service_date")) == "1").select("feed", "service_id", "service_date").distinct()


def well_formed(time_text) -> F.Column:
    """NULL times are allowed (not a timepoint); any other text must be H:M:S."""
    return time_text.isNull() | clock_is_valid(time_text)


def typed_rows(stop_times: DataFrame) -> DataFrame:
    """Well-formed stop times with times in seconds, repeats not yet removed.

    The clock texts are trimmed once and then parsed once per row, each step
    inside a one-element ``inline``: a generator keeps the optimizer from
    folding the step back into the next one, so filters on the parsed seconds
    read materialized columns instead of repeating trim, regex and split in
    every predicate and branch.
    """
    trimmed = stop_times.select(
        "feed",
        "trip_id",
        "stop_id",
        "arrival_time",
        "departure_time",
        F.inline(F.array(F.struct(
            F.col("stop_sequence").try_cast("int").alias("stop_sequence"),
            trim_space("arrival_time").alias("_arrival"),
            trim_space("departure_time").alias("_departure"),
        ))),
    )
    parsed = trimmed.select(
        "feed",
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_time",
        "departure_time",
        F.inline(F.array(F.struct(
            clock_seconds("_arrival", trimmed=True).alias("arrival_sec"),
            clock_seconds("_departure", trimmed=True).alias("departure_sec"),
        ))),
    )
    ok = (F.col("arrival_time").isNull() | F.col("arrival_sec").isNotNull()) & (
        F.col("departure_time").isNull() | F.col("departure_sec").isNotNull()
    )
    return parsed.filter(ok).select("feed", "trip_id", "stop_sequence", "stop_id", "arrival_sec", "departure_sec")


def quarantined_rows(stop_times: DataFrame) -> DataFrame:
    """Raw stop-time rows whose arrival or departure text is present but not a service time."""
    ok = well_formed(F.col("arrival_time")) & well_formed(F.col("departure_time"))
    return stop_times.filter(~ok)


def sized_tasks(rows: DataFrame) -> int:
    """Tasks for a shuffle of ``rows``: those that shuffles have anyway, or more if the files behind them are large."""
    return max(storage.input_bytes(rows) // TASK_BYTES, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dealt_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows exchanged on ``keys``, which also serves any finer grouping and joins on them.

    The number of tasks follows the size of the files, so that what a task holds does not grow
    with the timetable.
    """
    tasks = sized_tasks(rows)
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(tasks, *keys)
    return rows.repartition(*keys)


def distinct_by_trip(rows: DataFrame) -> DataFrame:
    """One row per (feed, trip_id, stop_sequence); the largest table crosses the network once."""
    # Rows equal in the key are copies, so removing exact repeats is enough;
    # a hash aggregate over the selected columns avoids a sort.
    return dealt_by(rows, "feed", "trip_id").distinct()


def split_stop_times(stop_times: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed, quarantine) stop times.

    typed: one row per distinct (feed, trip_id, stop_sequence) with times in
    seconds.  quarantine: raw rows whose arrival or departure text is present
    but not a service time.
    """
    return distinct_by_trip(typed_rows(stop_times)), quarantined_rows(stop_times)


def typed_stop_times(stop_times: DataFrame) -> DataFrame:
    return split_stop_times(stop_times)[0]


def clock_texts(stop_times: DataFrame) -> DataFrame:
    """Every distinct non-NULL arrival text with its seconds and validity."""
    texts = stop_times.select("arrival_time").filter(F.col("arrival_time").isNotNull()).distinct()
    return texts.select(
        "arrival_time",
        clock_seconds("arrival_time").alias("seconds"),
        clock_is_valid("arrival_time").alias("valid"),
    )


def feed_inventory(stops: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Row counts per feed and table; warns on a feed without stops, fails when none has any.

    Counts are partial aggregates, so only one small row per feed and task
    crosses the shuffle.
    """
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("feed").agg(F.count(F.lit(1)).alias(name))

    inv = (
        counts(stops, "stops")
        .join(counts(trips, "trips"), "feed", "full")
        .join(counts(stop_times, "stop_times"), "feed", "full")
        .select(
            "feed",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("stops", "trips", "stop_times")],
        )
        .withColumn("has_stops", F.col("stops") > 0)
    )
    warn_without_stops(feeds_with_stops(stops), feed_names(inv))
    return inv


def feed_names(df: DataFrame) -> set[str | None]:
    return {r["feed"] for r in df.select("feed").distinct().collect()}


def feeds_with_stops(stops: DataFrame) -> set[str | None]:
    """Names of the feeds in the stop table; fails when there are none."""
    found = feed_names(stops)
    if not found:
        raise RuntimeError("no timetable feed has stops")
    return found


def warn_without_stops(with_stops: set[str | None], feeds: Iterable[str | None]) -> None:
    missing = set(feeds) - with_stops
    if missing:
        log.warning("feeds without stops are skipped: %s", ", ".join(sorted(map(str, missing))))


def noting_feeds(stop_times: DataFrame, names: Observation) -> DataFrame:
    """The columns that headways need; whatever reads them also tells which feeds there are."""
    return stop_times.select("feed", *FEED_FILES["stop_times"]).observe(names, F.collect_set("feed").alias("feeds"))


def validation_report(stops: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Data-quality counts per feed of the stop-time table.

    Stop times cross the network once, dealt by trip; only counts per stop meet the stop table.
    """
    # Rows of one key are copies, so its other columns may join the grouping; copies are counted on the way.
    rows = dealt_by(stop_times.select(*STOP_TIME_KEY, "stop_id", "arrival_time"), "feed", "trip_id")
    distinct = rows.groupBy(*STOP_TIME_KEY, "stop_id", "arrival_time").agg(F.count(F.lit(1)).alias("copies"))
    trip_keys = trips.select("feed", "trip_id").distinct().withColumn("_trip", F.lit(True))
    stop_keys = stops.select("feed", "stop_id").distinct().withColumn("_stop", F.lit(True))
    arr_sec = clock_seconds("arrival_time")
    per_stop = distinct.join(trip_keys, ["feed", "trip_id"], "left").groupBy("feed", "stop_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(F.col("_trip").isNull()).alias("orphan_rows"),
        F.count_if(F.col("arrival_time").isNull()).alias("null_arrivals"),
        F.count_if(F.col("arrival_time").isNotNull() & ~clock_is_valid("arrival_time")).alias("malformed_arrivals"),
        F.count_if(arr_sec >= 86400).alias("late_arrivals"),
    )
    per_feed = per_stop.join(stop_keys, ["feed", "stop_id"], "left").groupBy("feed").agg(
        F.sum(F.when(F.col("_stop").isNull(), F.col("rows")).otherwise(0)).alias("unknown_stop_rows"),
        *[F.sum(c).alias(c) for c in ("repeated_rows", "orphan_rows", "null_arrivals", "malformed_arrivals", "late_arrivals")])
    null_routes = trips.groupBy("feed").agg(F.count_if(F.col("route_id").isNull()).alias("null_route_trips"))
    return (
        per_feed.join(null_routes, "feed", "left")
        .select(
            "feed",
            "repeated_rows",
            "orphan_rows",
            "unknown_stop_rows",
            "null_arrivals",
            "malformed_arrivals",
            "late_arrivals",
            F.coalesce(F.col("null_route_trips"), F.lit(0)).cast("bigint").alias("null_route_trips"),
        )
    )


def union_feeds(tables: list[DataFrame]) -> DataFrame:
    """Stack per-feed tables by column name; columns a feed lacks become NULL."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out
