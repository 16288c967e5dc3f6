"""Geospatial helpers for the quarter-degree grid and great-circle distances.

Wraparound at the poles and the antimeridian is not handled.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

from airshed.functions.columns import ColumnOrName, as_column

GRID_STEP = 0.25
EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


class Point(NamedTuple):
    """A latitude and longitude in degrees."""

    lat: float
    lon: float


class Grid(NamedTuple):
    """A regular grid of points within an inclusive bounding box."""

    south: float
    west: float
    north: float
    east: float
    step: float = GRID_STEP

    @property
    def latitudes(self) -> list[float]:
        """The grid's latitudes from south to north."""
        return self._lines(self.south, self.north)

    @property
    def longitudes(self) -> list[float]:
        """The grid's longitudes from west to east."""
        return self._lines(self.west, self.east)

    def _lines(self, start: float, end: float) -> list[float]:
        count = math.floor(round((end - start) / self.step, 9)) + 1
        return [round(start + i * self.step, 9) for i in range(count)]


# Coverage area of the nightly extract: 63 by 35 points.
DEFAULT_GRID = Grid(south=8.0, west=102.0, north=23.5, east=110.5)


def snap_to_grid(degrees: ColumnOrName, step: float = GRID_STEP) -> Column:
    """Snap a coordinate to the nearest grid line, rounding ties away from zero."""
    steps = as_column(degrees) / step
    fraction = steps % 1
    return (steps - fraction + (fraction * 2).cast("int")) * step


def distance_km(
    lat: ColumnOrName,
    lon: ColumnOrName,
    other_lat: ColumnOrName,
    other_lon: ColumnOrName,
) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""
    lat, lon, other_lat, other_lon = map(as_column, (lat, lon, other_lat, other_lon))
    lat_term = sin(radians(other_lat - lat) / 2)
    lon_term = sin(radians(other_lon - lon) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat)) * cos(radians(other_lat)) * lon_term * lon_term
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(haversine))


def radius_to_degrees(lat: ColumnOrName, radius_km: Column) -> tuple[Column, Column]:
    """Return the latitude and longitude deltas, in degrees, that bound a circle at ``lat``."""
    angular_radius = radius_km * (1 + 1e-9) / EARTH_RADIUS_KM
    sin_lon_delta = least(sin(angular_radius) / cos(radians(lat)), lit(1.0))
    return F.degrees(angular_radius), F.degrees(asin(sin_lon_delta))
