"""Point geometry as column expressions: great-circle distance, grid cells, planar km."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Local planar grid for zone fitting: origin (40.75, -73.95); a degree of
# latitude is 110.57 km and a degree of longitude 111.32 km x cos(40.75 deg).
PLANAR_ORIGIN_LAT = 40.75
PLANAR_ORIGIN_LON = -73.95
KM_PER_DEG_LAT = 110.57
KM_PER_DEG_LON = 111.32 * math.cos(math.radians(40.75))

# Grid cells: coordinates rounded half away from zero to this many decimals
# (about 1 km in the city).
CELL_DIGITS = 2


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km; the inner term is clipped to [0, 1].

    A null coordinate gives a null distance (the clip does not turn it into 0).
    """
    lat1, lon1, lat2, lon2 = _c(lat1), _c(lon1), _c(lat2), _c(lon2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    clipped = F.when(a < 0, F.lit(0.0)).when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius) * F.asin(F.sqrt(clipped))


def grid_cell(coord, digits: int = CELL_DIGITS) -> Column:
    """Snap a coordinate to its grid cell: round half away from zero on the decimal value."""
    return F.round(_c(coord), digits)


def cell_text(coord, digits: int = CELL_DIGITS) -> Column:
    """Shortest decimal text of a cell coordinate, no trailing zeros ('40.7', '-74')."""
    fixed = _c(coord).cast(f"decimal(12,{digits})").cast("string")
    return F.regexp_replace(fixed, r"\.?0+$", "")


def node_key(lat_cell, lon_cell, digits: int = CELL_DIGITS) -> Column:
    """Graph node key 'lat,lon' of a grid cell."""
    return F.concat_ws(",", cell_text(lat_cell, digits), cell_text(lon_cell, digits))


def project_x_km(lon) -> Column:
    return (_c(lon) - F.lit(PLANAR_ORIGIN_LON)) * F.lit(KM_PER_DEG_LON)


def project_y_km(lat) -> Column:
    return (_c(lat) - F.lit(PLANAR_ORIGIN_LAT)) * F.lit(KM_PER_DEG_LAT)


def unproject_lat(y_km) -> Column:
    return F.lit(PLANAR_ORIGIN_LAT) + _c(y_km) / F.lit(KM_PER_DEG_LAT)


def unproject_lon(x_km) -> Column:
    return F.lit(PLANAR_ORIGIN_LON) + _c(x_km) / F.lit(KM_PER_DEG_LON)
