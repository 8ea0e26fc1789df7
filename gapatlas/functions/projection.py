"""Lambert conformal conic projection with two standard parallels.

Formulas of the EPSG method 9802 (also in Snyder, *Map Projections: A Working
Manual*, 1987).  The constants are folded on the driver once; the per-vertex
work is plain Spark math (sin, tan, pow), so it runs inside generated code and
never leaves the JVM.  No datum shift is applied.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

US_SURVEY_FOOT_M = 1200.0 / 3937.0


def _dms(deg: float, minutes: float = 0.0) -> float:
    return deg + minutes / 60.0


@dataclass(frozen=True)
class LambertConic:
    semi_major_m: float
    inv_flattening: float
    lat1_deg: float
    lat2_deg: float
    lat0_deg: float
    lon0_deg: float
    false_easting: float
    false_northing: float
    unit_m: float = 1.0
    srid: int | None = None  # noted on projected columns, so that tables tell their system without a scan

    # Derived constants, folded once.
    @property
    def _consts(self):
        f = 1.0 / self.inv_flattening
        e2 = 2 * f - f * f
        e = math.sqrt(e2)

        def m(phi):
            return math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2)

        def t(phi):
            es = e * math.sin(phi)
            return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

        p1, p2, p0 = (math.radians(v) for v in (self.lat1_deg, self.lat2_deg, self.lat0_deg))
        m1, m2 = m(p1), m(p2)
        t1, t2, t0 = t(p1), t(p2), t(p0)
        n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        big_f = m1 / (n * t1 ** n)
        a_units = self.semi_major_m / self.unit_m
        r0 = a_units * big_f * t0 ** n
        return e, n, a_units * big_f, r0

    def columns(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """Projected (x, y) columns in the projection's unit from degree columns."""
        x, y = self._xy(lon, lat)
        return self._noted(x, "x"), self._noted(y, "y")

    def _noted(self, c: Column, name: str) -> Column:
        return c.alias(name, metadata={"srid": self.srid}) if self.srid else c

    def _xy(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        e, n, af, r0 = self._consts
        phi = F.radians(lat)
        es = F.lit(e) * F.sin(phi)
        t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(e / 2))
        r = F.lit(af) * F.pow(t, F.lit(n))
        theta = F.lit(n) * F.radians(lon - F.lit(self.lon0_deg))
        x = F.lit(self.false_easting) + r * F.sin(theta)
        y = F.lit(self.false_northing + r0) - r * F.cos(theta)
        return x, y

    def point(self, v: Column) -> Column:
        """struct<x,y> in degrees (x = longitude) to a projected struct<x,y>."""
        x, y = self._xy(v["x"], v["y"])
        return F.struct(x.alias("x"), y.alias("y"))

    def geometry(self, g: Column) -> Column:
        """Project every vertex of parts -> rings -> vertices; structure and order kept."""
        return self._noted(F.transform(g, lambda part: F.transform(part, lambda ring: F.transform(ring, self.point))), "geometry")

    def forward(self, lon, lat):
        """NumPy version, for checks and small driver-side constants."""
        e, n, af, r0 = self._consts
        phi = np.radians(np.asarray(lat, dtype=float))
        es = e * np.sin(phi)
        t = np.tan(np.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)
        r = af * t ** n
        theta = n * np.radians(np.asarray(lon, dtype=float) - self.lon0_deg)
        return self.false_easting + r * np.sin(theta), self.false_northing + r0 - r * np.cos(theta)


# EPSG:2229, NAD83 / California zone 5 (ftUS): GRS80 ellipsoid, standard
# parallels 35°28'N and 34°02'N, origin 33°30'N 118°W, false easting
# 6561666.667 ft and false northing 1640416.667 ft.
CA_ZONE5_FT = LambertConic(
    semi_major_m=6378137.0,
    inv_flattening=298.257222101,
    lat1_deg=_dms(35, 28),
    lat2_deg=_dms(34, 2),
    lat0_deg=_dms(33, 30),
    lon0_deg=-118.0,
    false_easting=6561666.667,
    false_northing=1640416.667,
    unit_m=US_SURVEY_FOOT_M,
    srid=2229,
)
