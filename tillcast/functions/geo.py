"""Geospatial expressions for latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def is_on_globe(lat: Column, lon: Column) -> Column:
    """Check that both coordinates are in range. Never true for null or NaN."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def unit_vector(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert coordinates to Cartesian ``x``, ``y`` and ``z`` columns on the unit sphere."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    return {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance between two points in kilometres."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = (
        cos(radians(lat_a))
        * cos(radians(lat_b))
        * F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(lat_term + lon_term, lit(1.0))))
