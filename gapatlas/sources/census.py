"""Census payloads: validity labels, choice of the current payload, JSON rows.

Each payload is one landed HTTP response for a (vintage, state, county)
request.  A payload is usable when the request succeeded and the body is a
JSON document rather than blanks or an HTML error page.  When a request was
answered more than once, the latest usable answer wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapatlas import defaults

VERDICT_OK = "ok"
REQUEST_KEY = ["vintage", "state", "county"]


def verdict(status: Column, body: Column) -> Column:
    """'http_error', 'blank', 'html' or 'ok' for one response."""
    trimmed = F.trim(body, F.lit(" \t\n\r\f\u000b"))
    return (
        F.when(status.isNull() | (status != 200), F.lit("http_error"))
        .when(body.isNull() | (F.length(trimmed) == 0), F.lit("blank"))
        .when(F.startswith(trimmed, F.lit("<")), F.lit("html"))
        .otherwise(F.lit(VERDICT_OK))
    )


def payload_check(payloads: DataFrame) -> DataFrame:
    """Label every payload and flag usable ones superseded by a later usable answer.

    The ranking is one window per request key, which holds a handful of rows.
    """
    labelled = payloads.withColumn("verdict", verdict(F.col("status"), F.col("body")))
    latest_first = Window.partitionBy(*REQUEST_KEY, "verdict").orderBy(F.col("received_at").desc(), F.col("fetch_id").desc())
    return labelled.withColumn(
        "superseded",
        (F.col("verdict") == VERDICT_OK) & (F.row_number().over(latest_first) > 1),
    )


def current_payloads(payloads: DataFrame, vintage: int | None = None) -> DataFrame:
    """The winning usable payload of each request key (optionally of one vintage)."""
    if vintage is not None:
        payloads = payloads.filter(F.col("vintage") == F.lit(vintage))
    checked = payload_check(payloads)
    return checked.filter((F.col("verdict") == VERDICT_OK) & ~F.col("superseded"))


def json_rows(payloads: DataFrame, columns=defaults.CENSUS_COLUMNS, keep=("fetch_id",)) -> DataFrame:
    """One text row per tract of each payload body, columns matched by header name.

    The body's first element names the columns in any order; ``row_number`` is
    the position after the header, from 1.  Values stay text exactly as given.
    """
    doc = F.from_json(F.col("body"), "array<array<string>>")
    parsed = payloads.select(*keep, doc.alias("doc"))
    exploded = parsed.select(
        *keep,
        F.col("doc")[0].alias("header"),
        F.posexplode(F.slice(F.col("doc"), 2, F.greatest(F.size("doc") - 1, F.lit(0)))).alias("pos", "row"),
    )
    picks = []
    for name in columns:
        idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
        picks.append(F.when(idx > 0, F.element_at(F.col("row"), idx)).alias(name))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("row_number"), *picks)


def payload_row_counts(payloads: DataFrame) -> DataFrame:
    """Data rows (header excluded) of the winning payload of each request key."""
    doc = F.from_json(F.col("body"), "array<array<string>>")
    return current_payloads(payloads).select(
        *REQUEST_KEY,
        "fetch_id",
        F.greatest(F.coalesce(F.size(doc), F.lit(0)) - 1, F.lit(0)).cast("bigint").alias("rows"),
    )
