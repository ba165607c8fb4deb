"""Geospatial functions on a spherical Earth model. Angles are in degrees and distances in metres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def grid_cell(degrees: Column, cells_per_degree: int) -> Column:
    """Return the row or column index of a latitude or longitude in a regular grid."""
    return F.floor(degrees * float(cells_per_degree)).cast("int")


def haversine_distance_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def to_cartesian(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert to Cartesian coordinates, which have no discontinuity at the poles or the antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = EARTH_RADIUS_M * F.cos(lat_rad)
    return (
        axis_distance * F.cos(lon_rad),
        axis_distance * F.sin(lon_rad),
        EARTH_RADIUS_M * F.sin(lat_rad),
    )
