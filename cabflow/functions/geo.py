"""Geographic expressions: great-circle distance, boxes and grid cells.

Spark has no spatial distance function, so distances are written out from
trigonometric built-ins.  They stay JVM-side and code-generated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, functions as F

#: Mean Earth radius in metres used for every great-circle distance.
EARTH_RADIUS_M = 6_371_008.8
#: One international mile in metres.
MILE_M = 1_609.344
#: Metres per degree of latitude on that sphere.
METRES_PER_DEGREE = math.pi * EARTH_RADIUS_M / 180.0
#: Half the circumference: no two points are farther apart.
HALF_CIRCUMFERENCE_M = math.pi * EARTH_RADIUS_M


@dataclass(frozen=True)
class Box:
    """Open latitude/longitude box; the default is the trip service area."""

    lat_min: float = 40.0
    lat_max: float = 41.0
    lon_min: float = -74.0
    lon_max: float = -73.0


#: The service area of the trip data: 40 < latitude < 41 and -74 < longitude < -73.
SERVICE_AREA = Box()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_box(lat: Column | str, lon: Column | str, box: Box = SERVICE_AREA) -> Column:
    """True when the point lies strictly inside ``box`` (edges excluded, nulls false)."""
    lat, lon = _col(lat), _col(lon)
    inside = ((lat > box.lat_min) & (lat < box.lat_max)
              & (lon > box.lon_min) & (lon < box.lon_max))
    return F.coalesce(inside, F.lit(False))


def haversine_m(lat1: Column | str, lon1: Column | str,
                lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in metres by the haversine formula; null if any input is null."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    root = F.sqrt(a)
    # Clamp rounding overshoot above 1 without turning a null into a number.
    root = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(root)


def equirectangular_m(lat1: Column | str, lon1: Column | str,
                      lat2: Column | str, lon2: Column | str) -> Column:
    """Fast planar approximation of the great-circle distance for short spans.

    Within a few tens of kilometres it stays well inside 0.5% of the haversine
    distance away from the poles, with one cosine and one square root per pair.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    x = dl * F.cos((p1 + p2) / 2)
    y = p2 - p1
    return F.lit(EARTH_RADIUS_M) * F.sqrt(x * x + y * y)


@dataclass(frozen=True)
class SearchBox:
    """Enclosing box of a circle; ``lon_min`` is None when every longitude can match."""

    lat_min: float
    lat_max: float
    lon_min: float | None
    lon_max: float | None


def enclosing_box(lat: float, lon: float, radius_m: float, margin: float = 1e-6) -> SearchBox:
    """Smallest latitude/longitude box holding every point within ``radius_m`` of a centre.

    For an angular radius d the box is d high and asin(sin d / cos lat) wide on
    each side.  The longitude bound is dropped when the circle reaches a pole or
    crosses the antimeridian.  A small relative margin keeps rounding from ever
    excluding a point that the exact distance accepts.
    """
    d = radius_m * (1 + margin) / EARTH_RADIUS_M + 1e-12
    dlat = math.degrees(d)
    lat_min, lat_max = lat - dlat, lat + dlat
    cos_lat = math.cos(math.radians(lat))
    if lat_max >= 90 or lat_min <= -90 or d >= math.pi / 2 or math.sin(d) >= cos_lat:
        return SearchBox(max(lat_min, -90.0), min(lat_max, 90.0), None, None)
    dlon = math.degrees(math.asin(math.sin(d) / cos_lat))
    if lon - dlon < -180 or lon + dlon > 180:
        return SearchBox(lat_min, lat_max, None, None)
    return SearchBox(lat_min, lat_max, lon - dlon, lon + dlon)


def box_filter(lat: Column | str, lon: Column | str, box: SearchBox) -> Column:
    """Prefilter on a search box, written so the Parquet scan can push it down."""
    lat, lon = _col(lat), _col(lon)
    cond = (lat >= box.lat_min) & (lat <= box.lat_max)
    if box.lon_min is not None:
        cond = cond & (lon >= box.lon_min) & (lon <= box.lon_max)
    return cond


def grid_cell(coordinate: Column | str, cells_per_degree: int = 100) -> Column:
    """Integer grid cell of a coordinate: floor(round(x * 10^6) / (10^6 / cells_per_degree)).

    Rounding to micro-degrees first puts texts that differ only in written
    digits (``-73.977602`` and ``-73.977602000000005``) in the same cell.
    """
    micro = F.round(_col(coordinate) * 1_000_000)
    return F.floor(micro / (1_000_000 // cells_per_degree)).cast("int")
