"""Default parameters of the analysis.

They describe the original study area (Los Angeles County, 2022 census
vintage, bus and rail feeds) and can be overridden per call.
"""

from __future__ import annotations

# Census vintage used for vehicle figures and tract boundaries.
VINTAGE = 2022

# Census table B25044 columns: all households, owner households without a
# vehicle, renter households without a vehicle.
HOUSEHOLDS_COL = "B25044_001E"
OWNER_ZERO_COL = "B25044_003E"
RENTER_ZERO_COL = "B25044_010E"
CENSUS_COLUMNS = ("NAME", HOUSEHOLDS_COL, OWNER_ZERO_COL, RENTER_ZERO_COL, "state", "county", "tract")

# Study county as (state, county) FIPS codes.
STUDY_COUNTIES = (("06", "037"),)

# Peak windows in seconds after service-day midnight, both ends included:
# 06:00-09:00 and 16:00-19:00.
PEAK_WINDOWS = ((21600, 32400), (57600, 68400))

# A stop is frequent when its best rounded peak headway is at most this many minutes.
FREQUENT_MINUTES = 15.0

# Walking catchment: circumradius in US survey feet and segments of the polygon
# that approximates the circle (16 per quadrant).
BUFFER_RADIUS_FT = 2640.0
BUFFER_SEGMENTS = 64

# Square feet per square mile.
SQFT_PER_SQMI = 5280.0 ** 2

# Classification thresholds (strict) in percent.
HIGH_NEED_PCT = 10.0
LOW_ACCESS_PCT = 50.0

# Offshore island tracts left out of reporting.
EXCLUDED_TRACTS = ("06037599000", "06037599100")

# The four class labels, exactly as reported.
CLASS_DESERT = "High Need / Low Access (Desert)"
CLASS_HIGH_NEED_HIGH_ACCESS = "High Need / High Access"
CLASS_LOW_NEED_LOW_ACCESS = "Low Need / Low Access"
CLASS_LOW_NEED_HIGH_ACCESS = "Low Need / High Access"

# Spatial reference ids.
SRID_NAD83 = 4269
SRID_WGS84 = 4326
SRID_CA_ZONE5_FT = 2229
