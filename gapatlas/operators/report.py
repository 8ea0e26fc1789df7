"""Need/access classes and the report tables built on them.

A tract has high need when more than 10% of its households have no vehicle,
and low access when more than half of its area is beyond walking distance of
frequent transit.  A missing value meets neither threshold, so tracts without
households or census rows still count (as low need / high access unless their
desert share is high).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapatlas import defaults
from gapatlas.functions.numeric import coalesce_false, round_half_even

SUMMARY_COLUMNS = ["classification", "tract_count", "total_households", "zero_veh_households", "pct_of_total_tracts"]


def attach_desert_area(tracts: DataFrame, deserts: DataFrame) -> DataFrame:
    """Left join of uncovered areas to every tract; no uncovered row means 0.0."""
    return tracts.join(deserts.select("GEOID", F.col("desert_area_sqmi").alias("_d")), "GEOID", "left").withColumn(
        "desert_area_sqmi", F.coalesce(F.col("_d"), F.lit(0.0))
    ).drop("_d")


def desert_share(desert_sqmi: Column, area_sqmi: Column) -> Column:
    """desert / area * 100, rounded half-to-even to 2 decimals, capped at 100; NULL for zero or NULL area."""
    pct = round_half_even(desert_sqmi / area_sqmi * 100.0, 2)
    return F.when((area_sqmi == 0) | area_sqmi.isNull(), F.lit(None).cast("double")).when(pct > 100.0, F.lit(100.0)).otherwise(pct)


def classification(pct_zero_veh: Column, pct_desert_area: Column,
                   need_pct: float = defaults.HIGH_NEED_PCT, access_pct: float = defaults.LOW_ACCESS_PCT) -> Column:
    high_need = coalesce_false(pct_zero_veh > F.lit(need_pct))
    low_access = coalesce_false(pct_desert_area > F.lit(access_pct))
    return (
        F.when(high_need & low_access, F.lit(defaults.CLASS_DESERT))
        .when(high_need, F.lit(defaults.CLASS_HIGH_NEED_HIGH_ACCESS))
        .when(low_access, F.lit(defaults.CLASS_LOW_NEED_LOW_ACCESS))
        .otherwise(F.lit(defaults.CLASS_LOW_NEED_HIGH_ACCESS))
    )


def classify(tracts: DataFrame, **thresholds) -> DataFrame:
    return tracts.withColumn("classification", classification(F.col("pct_zero_veh"), F.col("pct_desert_area"), **thresholds))


def exclude_tracts(tracts: DataFrame, excluded=defaults.EXCLUDED_TRACTS) -> DataFrame:
    """Drop listed GEOIDs (exact text); a NULL GEOID is kept."""
    return tracts.filter(~coalesce_false(F.col("GEOID").isin(list(excluded))))


def hotspots(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("classification") == F.lit(defaults.CLASS_DESERT))


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)


def class_totals(classified: DataFrame, keys=("classification",)) -> DataFrame:
    """Tract count and household sums (NULLs skipped, 0 when all NULL) per group."""
    return classified.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("tract_count"), _sum0("total_households"), _sum0("zero_veh_households")
    )


def with_share(counts: DataFrame, within=(), name: str = "pct_of_total_tracts") -> DataFrame:
    """tract_count / (sum over the group) * 100, rounded half-to-even to 1 decimal.

    Over the whole table the window holds one row per class (at most four);
    per county it holds at most four rows per county.
    """
    w = Window.partitionBy(*within)
    total = F.sum("tract_count").over(w)
    return counts.withColumn(name, round_half_even(F.col("tract_count").cast("double") / total * 100.0, 1))


def class_summary(classified: DataFrame) -> DataFrame:
    """The report: one row per class present, in label order."""
    return with_share(class_totals(classified)).select(*SUMMARY_COLUMNS).orderBy("classification")


def county_summary(classified: DataFrame) -> DataFrame:
    keys = ("STATEFP", "COUNTYFP", "classification")
    return with_share(class_totals(classified, keys), within=("STATEFP", "COUNTYFP"), name="pct_of_county_tracts")


def label_positions(df: DataFrame) -> DataFrame:
    """position = rank of the class label in ascending text order (at most four rows)."""
    return df.withColumn("position", F.row_number().over(Window.orderBy("classification")).cast("int"))


def _single_row_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row statistics table to every row (broadcast hash join on a constant key)."""
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(stats.withColumn("_k", F.lit(1))), "_k").drop("_k")


def desert_histogram(values: DataFrame, column: str = "pct_desert_area", bins: int = 25,
                     marker: float = defaults.LOW_ACCESS_PCT) -> DataFrame:
    """Equal-width bins over the observed range, empty bins included, with the marker's bin.

    lo, hi are the observed minimum and maximum (±0.5 when equal, 0 and 1
    with no values).  A value's bin is the number of i in 1..bins-1 with
    value >= lo + i * w, so the last bin includes hi.
    """
    spark = values.sparkSession
    v = values.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
    raw = v.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    stats = raw.select(
        F.when(F.col("lo0").isNull(), F.lit(0.0)).when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("hi0").isNull(), F.lit(1.0)).when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    def bin_of(x: Column) -> Column:
        steps = F.sequence(F.lit(1), F.lit(bins - 1))
        return F.aggregate(
            steps, F.lit(0), lambda acc, i: acc + F.when(x >= F.col("lo") + i * F.col("w"), 1).otherwise(0)
        )

    counted = _single_row_stats(v, stats).select(bin_of(F.col("v")).alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("tracts")
    )
    marker_bin = F.when((F.lit(marker) >= F.col("lo")) & (F.lit(marker) <= F.col("hi")), bin_of(F.lit(marker)))
    frame = _single_row_stats(spark.range(bins).select(F.col("id").cast("int").alias("bin")), stats)
    return (
        frame.join(counted, "bin", "left")
        .select(
            "bin",
            (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"),
            F.coalesce(F.col("tracts"), F.lit(0)).cast("bigint").alias("tracts"),
            marker_bin.cast("int").alias("threshold_bin"),
        )
        .orderBy("bin")
    )


def choropleth(classified: DataFrame) -> DataFrame:
    """Need shaded 0-1 over the observed range (0 when the range is empty), hotspots flagged."""
    stats = classified.agg(F.min("pct_zero_veh").alias("lo"), F.max("pct_zero_veh").alias("hi"))
    shade = F.when(F.col("pct_zero_veh").isNull(), F.lit(None).cast("double")).when(
        F.col("hi") == F.col("lo"), F.lit(0.0)
    ).otherwise((F.col("pct_zero_veh") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return _single_row_stats(classified, stats).select(
        "GEOID", "pct_zero_veh", shade.alias("shade"), (F.col("classification") == F.lit(defaults.CLASS_DESERT)).alias("is_hotspot")
    )


def unserved(zero_veh: Column, pct_desert: Column) -> Column:
    """Zero-vehicle households estimated beyond walking distance (area share)."""
    return zero_veh.cast("double") * pct_desert / 100.0


def county_unserved(coverage: DataFrame) -> DataFrame:
    per_tract = coverage.withColumn(
        "_unserved", F.coalesce(unserved(F.col("zero_veh_households"), F.col("pct_desert_area")), F.lit(0.0))
    )
    agg = per_tract.groupBy("STATEFP", "COUNTYFP").agg(
        F.coalesce(F.sum("zero_veh_households"), F.lit(0)).cast("bigint").alias("zero_veh_households"),
        F.sum("_unserved").alias("unserved_zero_veh"),
    )
    return agg.withColumn(
        "pct_unserved",
        F.when(F.col("zero_veh_households") != 0,
               round_half_even(F.col("unserved_zero_veh") / F.col("zero_veh_households") * 100.0, 2)),
    )


def top_unserved_by_county(coverage: DataFrame, k: int = 10, salt_buckets: int = 16) -> DataFrame:
    """The k tracts of each county with the most unserved zero-vehicle households.

    Two-phase top-k: first within (county, hash bucket of GEOID), then within
    the county over at most ``salt_buckets * k`` survivors, so a county holding
    most tracts never lands whole in one window partition.
    """
    scored = coverage.select(
        "STATEFP", "COUNTYFP", "GEOID", unserved(F.col("zero_veh_households"), F.col("pct_desert_area")).alias("unserved")
    ).filter(F.col("unserved").isNotNull())
    order = [F.col("unserved").desc(), F.col("GEOID").asc()]
    bucket = F.pmod(F.xxhash64("GEOID"), F.lit(salt_buckets))
    local = scored.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("STATEFP", "COUNTYFP", "_b").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("STATEFP", "COUNTYFP").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select("STATEFP", "COUNTYFP", F.col("rank").cast("int"), "GEOID", "unserved")
