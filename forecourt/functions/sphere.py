"""Geospatial functions using a spherical Earth model.

Coordinates are represented as 3D Cartesian points. Chord length increases monotonically with
great-circle distance and needs no special handling at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    hypot,
    least,
    lit,
    radians,
    sin,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check ``latitude`` and ``longitude`` are in range. Zero is valid; null and NaN are not."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert coordinates in degrees to an Earth-centred (x, y, z) struct in kilometres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = EARTH_RADIUS_KM * cos(lat_rad)
    return struct(
        (xy_radius * cos(lon_rad)).alias("x"),
        (xy_radius * sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * sin(lat_rad)).alias("z"),
    )


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord_km / (2 * EARTH_RADIUS_KM), lit(1.0)))


def distance_km(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two Cartesian points."""
    dx, dy, dz = (point_a[axis] - point_b[axis] for axis in AXES)
    return chord_to_arc_km(hypot(hypot(dx, dy), dz))
