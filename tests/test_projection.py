"""State-plane projection at published control points, in Spark columns and in NumPy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gapatlas.functions.projection import CA_ZONE5_FT

# (lon, lat) -> (x, y) in US survey feet for NAD83 / California zone 5.
CONTROL = [((-118.0, 33.5), (6561666.667, 1640416.667)), ((-118.25, 34.05), (6485936.67, 1840672.32))]


def test_columns_hit_control_points(spark):
    df = spark.createDataFrame([c[0] for c in CONTROL], "lon double, lat double")
    x, y = CA_ZONE5_FT.columns(F.col("lon"), F.col("lat"))
    got = df.select(x.alias("x"), y.alias("y")).collect()
    for row, (_, (ex, ey)) in zip(got, CONTROL):
        assert row["x"] == pytest.approx(ex, abs=0.01)
        assert row["y"] == pytest.approx(ey, abs=0.01)


def test_numpy_and_columns_agree(spark):
    pts = [(-118.0 + i * 0.37, 33.0 + i * 0.21) for i in range(8)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    x, y = CA_ZONE5_FT.columns(F.col("lon"), F.col("lat"))
    got = df.select(x.alias("x"), y.alias("y")).collect()
    nx, ny = CA_ZONE5_FT.forward([p[0] for p in pts], [p[1] for p in pts])
    for i, row in enumerate(got):
        assert row["x"] == pytest.approx(nx[i], abs=1e-6)
        assert row["y"] == pytest.approx(ny[i], abs=1e-6)
