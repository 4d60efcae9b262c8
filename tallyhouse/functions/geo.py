"""Geospatial column expressions that assume a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are in range. Null and NaN do not pass."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates in kilometres.

    A Cartesian grid has no discontinuity at the antimeridian and does not shrink near the poles.
    """
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * cos(lat_rad) * cos(lon_rad),
        "y": EARTH_RADIUS_KM * cos(lat_rad) * sin(lon_rad),
        "z": EARTH_RADIUS_KM * sin(lat_rad),
    }


def chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(surface_km / (2 * EARTH_RADIUS_KM))


def squared_chord(point_a: Column, point_b: Column) -> Column:
    """Return the squared Euclidean distance between two structs with fields x, y and z."""
    dx, dy, dz = (point_a[axis] - point_b[axis] for axis in AXES)
    return dx * dx + dy * dy + dz * dz


def great_circle_km(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two structs with fields x, y and z."""
    half_angle_sine = sqrt(squared_chord(point_a, point_b)) / (2 * EARTH_RADIUS_KM)
    return 2 * EARTH_RADIUS_KM * asin(least(half_angle_sine, lit(1.0)))
