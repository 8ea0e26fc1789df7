"""Report operators on small made-up tables: histogram bins, class labels and shares."""

from __future__ import annotations

import pytest

from gapatlas import defaults
from gapatlas.operators import report


def _brute_histogram(values, bins=25, marker=50.0):
    vals = [v for v in values if v is not None]
    if not vals:
        lo, hi = 0.0, 1.0
    elif min(vals) == max(vals):
        lo, hi = min(vals) - 0.5, max(vals) + 0.5
    else:
        lo, hi = min(vals), max(vals)
    w = (hi - lo) / bins

    def bin_of(x):
        return sum(1 for i in range(1, bins) if x >= lo + i * w)

    counts = [0] * bins
    for v in vals:
        counts[bin_of(v)] += 1
    mark = bin_of(marker) if lo <= marker <= hi else None
    return [(b, lo + b * w, lo + (b + 1) * w, counts[b], mark) for b in range(bins)]


@pytest.mark.parametrize("values", [
    [0.13, 50.0, 99.88, 99.88, None, 12.5, 33.3, 0.13],
    [7.0, 7.0],
    [],
    [None, None],
    [0.0, 100.0, 4.0, 8.0, 96.0],
])
def test_histogram_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "pct_desert_area double")
    got = [tuple(r) for r in report.desert_histogram(df).collect()]
    want = _brute_histogram(values)
    assert len(got) == 25
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[3] == w[3] and g[4] == w[4]
        assert g[1] == pytest.approx(w[1]) and g[2] == pytest.approx(w[2])


def test_classes_use_strict_thresholds_and_treat_null_as_low(spark):
    rows = [("a", 10.0, 50.0), ("b", 10.01, 50.0), ("c", 10.01, 50.01), ("d", 10.0, 50.01), ("e", None, None),
            ("f", None, 80.0), ("g", 30.0, None)]
    df = spark.createDataFrame(rows, "GEOID string, pct_zero_veh double, pct_desert_area double")
    got = {r["GEOID"]: r["classification"] for r in report.classify(df).collect()}
    assert got == {
        "a": defaults.CLASS_LOW_NEED_HIGH_ACCESS, "b": defaults.CLASS_HIGH_NEED_HIGH_ACCESS,
        "c": defaults.CLASS_DESERT, "d": defaults.CLASS_LOW_NEED_LOW_ACCESS, "e": defaults.CLASS_LOW_NEED_HIGH_ACCESS,
        "f": defaults.CLASS_LOW_NEED_LOW_ACCESS, "g": defaults.CLASS_HIGH_NEED_HIGH_ACCESS,
    }


def test_shares_round_half_even_to_one_decimal(spark):
    counts = spark.createDataFrame(
        [(defaults.CLASS_HIGH_NEED_HIGH_ACCESS, 683), (defaults.CLASS_DESERT, 91),
         (defaults.CLASS_LOW_NEED_HIGH_ACCESS, 1045), (defaults.CLASS_LOW_NEED_LOW_ACCESS, 677)],
        "classification string, tract_count bigint")
    got = {r["classification"]: r["pct_of_total_tracts"] for r in report.with_share(counts).collect()}
    assert got == {defaults.CLASS_HIGH_NEED_HIGH_ACCESS: 27.4, defaults.CLASS_DESERT: 3.6,
                   defaults.CLASS_LOW_NEED_HIGH_ACCESS: 41.9, defaults.CLASS_LOW_NEED_LOW_ACCESS: 27.1}


def test_exclusion_keeps_null_keys(spark):
    df = spark.createDataFrame([("06037599000",), ("06037599100",), ("06037100100",), (None,)], "GEOID string")
    got = sorted((r["GEOID"] for r in report.exclude_tracts(df).collect()), key=lambda v: (v is None, v))
    assert got == ["06037100100", None]
