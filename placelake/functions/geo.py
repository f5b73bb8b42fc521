"""Geospatial distance and grid expressions.

Spatial searches use earth-centred Cartesian coordinates ``x``, ``y`` and ``z``, in metres. The chord length
between two points increases with their great-circle distance, and a 3D grid has no discontinuity at the poles
or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Return whether ``lat`` and ``lon`` are in range; swapped coordinates usually are not."""
    return expr("abs(lat) <= 90 AND abs(lon) <= 180")


def to_cartesian() -> dict[str, Column]:
    """Convert ``lat`` and ``lon`` to Cartesian ``x``, ``y`` and ``z`` columns."""
    return {
        "x": expr(f"{EARTH_RADIUS_M}D * cos(radians(lat)) * cos(radians(lon))"),
        "y": expr(f"{EARTH_RADIUS_M}D * cos(radians(lat)) * sin(radians(lon))"),
        "z": expr(f"{EARTH_RADIUS_M}D * sin(radians(lat))"),
    }


def chord_length_m(arc_m: float) -> float:
    """Convert the great-circle distance ``arc_m`` to a straight-line chord length in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def haversine_distance_m(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return the haversine distance in metres between two points, given by column name."""
    lat_term = f"pow(sin(radians({other_lat} - {lat}) / 2), 2)"
    lon_term = f"cos(radians({lat})) * cos(radians({other_lat})) * pow(sin(radians({other_lon} - {lon}) / 2), 2)"
    return expr(
        f"2 * {EARTH_RADIUS_M}D * asin(sqrt(least({lat_term} + {lon_term}, 1D)))"
    )


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Bucket ``lat`` and ``lon`` into the grid indices ``cell_lat`` and ``cell_lon``."""
    return {
        f"cell_{axis}": expr(f"int(floor({axis} * {cells_per_degree:d}))")
        for axis in ("lat", "lon")
    }
