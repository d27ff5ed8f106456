"""Geospatial column expressions using a spherical Earth model.

A position is a pair of columns ``<prefix>latitude`` and ``<prefix>longitude``, in degrees,
identified by its prefix. Segment endpoints may also be structs of latitude and longitude.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    cos,
    floor,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sin,
    sqrt,
    try_divide,
)

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_195.0


def _lat_lon_columns(position: str | Column) -> tuple[Column, Column]:
    if isinstance(position, Column):
        return position["latitude"], position["longitude"]
    return col(f"{position}latitude"), col(f"{position}longitude")


def has_valid_coordinates() -> Column:
    """Return true where both coordinates are non-null and in range."""
    latitude, longitude = _lat_lon_columns("")
    return coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), lit(False)
    )


def has_gps_fix() -> Column:
    """Return true for a valid GPS fix. Receivers without a fix report (0, 0)."""
    latitude, longitude = _lat_lon_columns("")
    return has_valid_coordinates() & ((latitude != 0) | (longitude != 0))


def great_circle_m(start: str, end: str = "") -> Column:
    """Return the haversine distance in metres between the positions with the given prefixes."""
    (lat_a, lon_a), (lat_b, lon_b) = _lat_lon_columns(start), _lat_lon_columns(end)
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lon_term = sin(radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_M * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def bearing(start: str | Column, end: str | Column = "") -> Column:
    """Return the bearing between two nearby positions, in radians clockwise from north."""
    (lat_a, lon_a), (lat_b, lon_b) = _lat_lon_columns(start), _lat_lon_columns(end)
    return atan2((lon_b - lon_a) * cos(radians(lat_a)), lat_b - lat_a)


def to_ecef(prefix: str = "") -> list[Column]:
    """Convert a position to Earth-centred, Earth-fixed (ECEF) x, y and z, in metres.

    These coordinates are safe for a spatial grid index: the difference along any axis never
    exceeds the surface distance, and the poles and antimeridian need no special handling.
    """
    latitude, longitude = (radians(angle) for angle in _lat_lon_columns(prefix))
    xy_radius = EARTH_RADIUS_M * cos(latitude)
    return [
        xy_radius * cos(longitude),
        xy_radius * sin(longitude),
        EARTH_RADIUS_M * sin(latitude),
    ]


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the position's ``cell_y`` and ``cell_x`` on a regular latitude/longitude grid."""
    latitude, longitude = _lat_lon_columns("")
    return {
        "cell_y": floor(latitude * cells_per_degree).cast("int"),
        "cell_x": floor(longitude * cells_per_degree).cast("int"),
    }


def project_on_segment(
    start: str, end: str, reference_latitude: Column
) -> tuple[Column, Column]:
    """Project the row's position onto a segment; return the fraction along it and distance to it.

    Distances are in metres, on an equirectangular projection with true scale at
    ``reference_latitude``.
    """
    return project_planar_offsets(*to_planar_offsets(start, end, reference_latitude))


def to_planar_offsets(
    start: str | Column, end: str | Column, reference_latitude: Column
) -> list[Column]:
    """Return east/north offsets in metres from ``start`` to ``end`` and to the row's position."""
    (lat_a, lon_a), (lat_b, lon_b), (lat, lon) = (
        _lat_lon_columns(start),
        _lat_lon_columns(end),
        _lat_lon_columns(""),
    )
    lon_scale = METRES_PER_DEGREE * cos(radians(reference_latitude))
    dx = (lon_b - lon_a) * lon_scale
    dy = (lat_b - lat_a) * METRES_PER_DEGREE
    px = (lon - lon_a) * lon_scale
    py = (lat - lat_a) * METRES_PER_DEGREE
    return [dx, dy, px, py]


def project_planar_offsets(
    dx: Column, dy: Column, px: Column, py: Column
) -> tuple[Column, Column]:
    """Return the fraction along a segment and the distance to it in metres.

    Takes the output of :func:`to_planar_offsets`.
    """
    unclamped = try_divide(px * dx + py * dy, dx * dx + dy * dy)
    fraction = least(greatest(unclamped, lit(0.0)), lit(1.0))
    return fraction, hypot(px - fraction * dx, py - fraction * dy)
