"""Geospatial distance and grid helpers for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    greatest,
    isnull,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from tillwatch.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
) -> Column:
    """Return the great-circle distance in km, or null if any coordinate is null."""
    lon_scale = cos(radians(from_lat)) * cos(radians(to_lat))
    haversine = _haversine(from_lat, to_lat) + lon_scale * _haversine(from_lon, to_lon)
    # Rounding error can push the value just outside [0, 1], e.g. for antipodal points.
    # least() and greatest() skip nulls, so null coordinates need a separate check.
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    has_null = isnull(from_lat) | isnull(from_lon) | isnull(to_lat) | isnull(to_lon)
    return when(~has_null, 2 * EARTH_RADIUS_KM * asin(sqrt(clamped)))


def coordinates_in_range(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def is_valid_location(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check whether a point is in range and is not (0, 0), the missing-location sentinel."""
    return coordinates_in_range(lat, lon) & (
        (as_column(lat) != 0) | (as_column(lon) != 0)
    )


def grid_cell_index(degrees: ColumnOrName, cells_per_degree: Column | int) -> Column:
    """Return the grid cell index of a coordinate, rounding toward negative infinity."""
    return floor(as_column(degrees) * cells_per_degree).cast("int")


def _haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.pow(sin(radians(as_column(end) - as_column(start)) / 2), 2)
