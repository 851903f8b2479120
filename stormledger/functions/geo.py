"""Geospatial expressions for the feeds' Mercator projection, the weather grid, map blocks and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.numbers import FINITE_OR_NULL_SQL, is_finite

EARTH_RADIUS_M = 6378137.0
GRID_STEPS_PER_DEGREE = 4
BLOCKS_PER_DEGREE = 16


def mercator_to_degrees(easting: str, northing: str) -> dict[str, Column]:
    """Convert spherical Mercator metres to ``longitude`` and ``latitude``; both null unless both inputs are finite."""
    both_finite = is_finite(easting, northing)
    return {
        "longitude": F.when(
            both_finite, F.expr(f"degrees({easting} / {EARTH_RADIUS_M}D)")
        ),
        "latitude": F.when(
            both_finite, F.expr(f"degrees(atan(sinh({northing} / {EARTH_RADIUS_M}D)))")
        ),
    }


def to_grid_index(degrees: str) -> Column:
    """Return the nearest quarter-degree grid index, rounding ties north or east; null for non-finite input."""
    return F.expr(
        f"floor({FINITE_OR_NULL_SQL.format(degrees)} * {GRID_STEPS_PER_DEGREE} + 0.5D)"
    )


def from_grid_index(grid_index: str) -> Column:
    """Convert a grid index to degrees."""
    return F.expr(f"{grid_index} / {GRID_STEPS_PER_DEGREE}")


def to_block_index(degrees: str) -> Column:
    """Return the index of the 1/16-degree map block containing a coordinate."""
    return F.expr(f"try_cast(floor({degrees} * {BLOCKS_PER_DEGREE}) AS int)")


def has_coordinates_in_range() -> Column:
    """Check that ``latitude`` and ``longitude`` are within their valid ranges."""
    return F.expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def has_valid_location() -> Column:
    """Check that the coordinates are in range and not (0, 0), the feeds' sentinel for an unknown location."""
    return has_coordinates_in_range() & F.expr("latitude != 0 OR longitude != 0")


def great_circle_metres(
    latitude: str, longitude: str, to_latitude: str, to_longitude: str
) -> Column:
    """Return the haversine distance between two points, in metres."""
    return F.expr(f"""2 * {EARTH_RADIUS_M}D * asin(sqrt(abs(
                pow(sin(radians({to_latitude} - {latitude}) / 2), 2)
                + cos(radians({latitude})) * cos(radians({to_latitude}))
                  * pow(sin(radians({to_longitude} - {longitude}) / 2), 2))))""")


def to_ecef_metres(latitude: str, longitude: str) -> dict[str, Column]:
    """Return Earth-centred (ECEF) ``x``, ``y`` and ``z``, which are continuous at the poles and the antimeridian."""
    return {
        "x": F.expr(
            f"{EARTH_RADIUS_M}D * cos(radians({latitude})) * cos(radians({longitude}))"
        ),
        "y": F.expr(
            f"{EARTH_RADIUS_M}D * cos(radians({latitude})) * sin(radians({longitude}))"
        ),
        "z": F.expr(f"{EARTH_RADIUS_M}D * sin(radians({latitude}))"),
    }
