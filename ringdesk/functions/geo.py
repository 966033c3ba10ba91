"""Coordinate validation and distance calculations for caller locations.

Distances use 3D Cartesian coordinates. Chord length increases monotonically with great-circle
distance, and a 3D grid needs no special handling for the poles or the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000
AXES = ("x", "y", "z")


def has_location() -> Column:
    """Check that latitude and longitude are in range and are not the (0, 0) placeholder."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    is_in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return is_in_range & ((latitude != 0) | (longitude != 0))


def position() -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred coordinates in metres, keyed by `AXES`."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return {
        "x": EARTH_RADIUS_METRES * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_METRES * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_METRES * F.sin(latitude),
    }


def chord_metres(great_circle_metres: float) -> float:
    """Convert a great-circle distance to its chord length."""
    angle = min(great_circle_metres / EARTH_RADIUS_METRES, math.pi)
    return 2 * EARTH_RADIUS_METRES * math.sin(angle / 2)


def euclidean_distance_metres(left: str, right: str) -> Column:
    """Return the Euclidean distance between two structs or aliased DataFrames with `AXES` fields."""
    return F.sqrt(
        sum((F.col(f"{left}.{axis}") - F.col(f"{right}.{axis}")) ** 2 for axis in AXES)
    )


def great_circle_distance_metres(left: str, right: str) -> Column:
    """Return the great-circle distance; numerically stable for both nearby and antipodal points."""
    vector_sum_norm = F.sqrt(
        sum((F.col(f"{left}.{axis}") + F.col(f"{right}.{axis}")) ** 2 for axis in AXES)
    )
    return (
        2
        * EARTH_RADIUS_METRES
        * F.atan2(euclidean_distance_metres(left, right), vector_sum_norm)
    )


def within_metres(left: str, right: str, max_metres: float) -> Column:
    """Check whether the great-circle distance between two points is at most `max_metres`."""
    return euclidean_distance_metres(left, right) <= chord_metres(max_metres)
