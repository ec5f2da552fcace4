"""Geospatial functions on a spherical Earth, with coordinates in degrees and distances in metres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

_Z_ORDER_STEPS_PER_DEGREE = 1_000


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Return whether the coordinates are in range and not (0, 0), which devices report when they have no GPS fix."""
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return F.coalesce(in_range & ((latitude != 0) | (longitude != 0)), F.lit(False))


def distance_m(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Return the great-circle distance using the haversine formula, which stays accurate down to a few metres."""
    sin_half_dlat = F.sin(F.radians(other_latitude - latitude) / 2)
    sin_half_dlon = F.sin(F.radians(other_longitude - longitude) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(latitude))
        * F.cos(F.radians(other_latitude))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_ecef(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (ECEF) coordinates in metres, avoiding special cases at the poles and antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = EARTH_RADIUS_M * F.cos(lat_rad)
    return (
        axis_distance * F.cos(lon_rad),
        axis_distance * F.sin(lon_rad),
        EARTH_RADIUS_M * F.sin(lat_rad),
    )


def z_order(latitude: Column, longitude: Column) -> Column:
    """Return a Z-order (Morton) sort key that mostly preserves spatial locality, or null for an invalid position."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit beside each, leaving room for the other coordinate.
        return F.conv(F.bin(F.floor(degrees * _Z_ORDER_STEPS_PER_DEGREE)), 4, 10).cast(
            "long"
        )

    interleaved = 2 * spread_bits(latitude + 90) + spread_bits(longitude + 180)
    return F.when(is_valid_position(latitude, longitude), interleaved)
