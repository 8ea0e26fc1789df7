"""What single routes and stops add, against measuring everything again without or with each of them.

Tracts are made-up squares of 6,000 ft; stops lie at random positions among and beyond them.
"""

from __future__ import annotations

import numpy as np
import pytest

from gapatlas import defaults
from gapatlas.operators import marginal
from gapatlas.operators.area_kernel import covered_area

SIDE = 6000.0
HOUSEHOLDS = [120, 0, None, -5, 40, 75]


def corners(i: int) -> list[tuple[float, float]]:
    x, y = SIDE * (i % 3), SIDE * (i // 3)
    return [(x, y), (x, y + SIDE), (x + SIDE, y + SIDE), (x + SIDE, y), (x, y)]


@pytest.fixture(scope="module")
def tracts(spark):
    rows = [(f"{i:011d}", [[[{"x": x, "y": y} for x, y in corners(i)]]], SIDE ** 2, n) for i, n in enumerate(HOUSEHOLDS)]
    return spark.createDataFrame(rows, "GEOID string, geometry array<array<array<struct<x:double,y:double>>>>, "
                                       "area_ft2 double, zero_veh_households bigint")


def measured(centres: list[tuple[float, float]]) -> tuple[float, float]:
    """Square miles of the union, and households in it."""
    def area(rings):
        return covered_area(rings, centres, defaults.BUFFER_RADIUS_FT)

    served = sum(n * area([(*np.array(corners(i)).T, True)]) / SIDE ** 2 for i, n in enumerate(HOUSEHOLDS) if n and n > 0)
    return area(None) / defaults.SQFT_PER_SQMI, served


def positions(n: int, seed: int) -> list[tuple[float, float]]:
    return [tuple(p) for p in np.random.default_rng(seed).uniform(-3000, [3 * SIDE, 2 * SIDE + 3000], (n, 2)).round(1).tolist()]


def test_withdrawing_each_route_in_turn(spark, tracts):
    draw, at = np.random.default_rng(1), positions(14, 2)
    at[5] = at[4]
    headways = [("bus", f"s{s}", f"r{r}", float(draw.choice([5.0, 15.0, 15.1, 40.0]))) for s in range(14) for r in range(5) if draw.random() < 0.5]
    headways += [("bus", "nowhere", "r0", 10.0), ("rail", "s1", "r0", 90.0), ("rail", "s1", "r1", None)]
    frequent = {s for _, s, _, h in headways if h and h <= 15}
    stops = [("bus", f"s{s}", *p) for s, p in enumerate(at) if f"s{s}" in frequent] + [("bus", "nowhere", None, None)]
    got = marginal.route_withdrawal_impact(tracts, spark.createDataFrame(stops, "feed string, stop_id string, x double, y double"),
                                           spark.createDataFrame(headways, "feed string, stop_id string, route_id string, min_headway_min double"))
    got = {(r.feed, r.route_id): r[2:] for r in got.collect()}
    assert set(got) == {(f, r) for f, _, r, _ in headways}
    everything = measured([(x, y) for *_, x, y in stops if x is not None])
    for (feed, route), (n, area, households) in got.items():
        left = {s for f, s, r, h in headways if h and h <= 15 and (f, r) != (feed, route)}
        remaining = measured([(x, y) for _, s, x, y in stops if s in left and x is not None])
        assert n == len(frequent - left)
        assert (area, households) == pytest.approx((everything[0] - remaining[0], everything[1] - remaining[1]), abs=1e-6)
    assert sum(n > 0 for n, *_ in got.values()) > 1


def test_upgrading_each_stop_alone(spark, tracts):
    schema = "feed string, stop_id string, x double, y double"
    frequent, others = positions(6, 3), positions(12, 4)
    others[0] = frequent[0]
    candidates = [("bus", f"s{i}", *p) for i, p in enumerate(others)] + [("bus", "nowhere", None, 5.0)]
    got = marginal.stop_upgrade_gain(tracts, spark.createDataFrame([("rail", f"s{i}", *p) for i, p in enumerate(frequent)], schema),
                                     spark.createDataFrame(candidates, schema))
    got = {r.stop_id: r[2:] for r in got.collect()}
    before = measured(frequent)
    assert got.pop("nowhere") == (None, None) and got["s0"] == (0, 0) and len(got) == 12
    for i, p in enumerate(others):
        after = measured([*frequent, p])
        assert got[f"s{i}"] == pytest.approx((after[0] - before[0], after[1] - before[1]), abs=1e-6)
