"""Joins that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is looked up by broadcast if it holds more than one in so many rows; there are fewer such keys than this.
LARGE_KEYS = 1000


def look_up(rows: DataFrame, found: DataFrame, key: str, n_rows: str) -> DataFrame:
    """Inner join of ``rows`` with ``found``, which has each ``key`` once.

    The column ``n_rows`` of ``found`` says how many of the rows hold the key; it is dropped. Both
    tables are read twice, so they should be written ones.
    """
    total = found.agg(F.sum(n_rows)).first()[0] or 0
    large = F.broadcast(found.where(F.col(n_rows) * LARGE_KEYS > total).drop(n_rows))
    small = found.where(F.col(n_rows) * LARGE_KEYS <= total).drop(n_rows)
    others = rows.join(large.select(key), key, "left_anti")
    return rows.join(large, key).unionByName(others.join(small, key))
