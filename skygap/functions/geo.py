"""Distances, bearings and grid cells on a spherical Earth. Angles are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6372.8
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
KM_PER_NAUTICAL_MILE = 1.852


def haversine_km(
    lat: str = "lat", lon: str = "lon", lat2: str = "lat2", lon2: str = "lon2"
) -> Column:
    """Return the great-circle distance between two points given by column name; null if any coordinate is null."""
    haversine = f"""pow(sin(radians({lat2} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon}) / 2), 2)"""
    # For antipodal points, floating-point error can push the haversine above 1, making asin return NaN.
    return expr(
        f"{2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt(abs({haversine}))), pi() / 2)"
    )


def is_valid_lat_lon(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that the coordinates are in range; never true for null or NaN."""
    return expr(f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180")


def cartesian_km(lat: str = "lat", lon: str = "lon") -> tuple[str, str, str]:
    """Return Earth-centred x, y and z coordinates as SQL expressions.

    Two points never differ on any axis by more than their great-circle distance, so a grid over
    these axes needs no special handling at the poles or the antimeridian.
    """
    axis_distance = f"{EARTH_RADIUS_KM}D * cos(radians({lat}))"
    return (
        f"{axis_distance} * cos(radians({lon}))",
        f"{axis_distance} * sin(radians({lon}))",
        f"{EARTH_RADIUS_KM}D * sin(radians({lat}))",
    )


def signed_angle_diff(start: str, end: str) -> Column:
    """Return the shortest signed angle from ``start`` to ``end``, between -180 and 180."""
    delta = f"(({end}) % 360 - ({start}) % 360)"
    return expr(f"{delta} - 360 * rint({delta} / 360)")


def bearing(lat: str, lon: str, lat2: str, lon2: str) -> Column:
    """Return the initial bearing from the first point to the second, clockwise from north (0 to 360)."""
    east = f"sin(radians({lon2} - {lon})) * cos(radians({lat2}))"
    north = f"""cos(radians({lat})) * sin(radians({lat2}))
        - sin(radians({lat})) * cos(radians({lat2})) * cos(radians({lon2} - {lon}))"""
    return expr(f"pmod(degrees(atan2({east}, {north})), 360)")


def relative_velocity() -> tuple[Column, Column]:
    """Return the east and north components, in knots, of the second aircraft's velocity relative to the first."""
    return (
        expr("spd2 * sin(radians(trak2)) - spd * sin(radians(trak))"),
        expr("spd2 * cos(radians(trak2)) - spd * cos(radians(trak))"),
    )


def degree_cell() -> list[Column]:
    """Return ``cell_lat`` and ``cell_lon``, the one-degree grid cell containing ``lat`` and ``lon``."""
    return [
        expr(f"try_cast(floor({name}) AS int) AS cell_{name}")
        for name in ("lat", "lon")
    ]


def mercator_tile(zoom: int) -> list[Column]:
    """Return Web Mercator ``tile_x`` and ``tile_y`` for ``lat`` and ``lon``; longitude 180 maps to the last tile column."""
    tiles_per_axis = 2**zoom
    return [
        expr(
            f"int(least(floor((lon + 180) / 360 * {tiles_per_axis}), {tiles_per_axis - 1})) AS tile_x"
        ),
        expr(
            f"int(floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * {tiles_per_axis})) AS tile_y"
        ),
    ]
