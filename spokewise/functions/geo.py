"""Geospatial expressions for coordinates, distances and zones.

Spatial searches convert coordinates to Earth-centred Cartesian points (x, y, z) in metres. A cubic
grid over these points has no discontinuity at the antimeridian and does not shrink near the poles.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column
from spokewise.functions.conditions import first_match
from spokewise.settings import OTHER_ZONE, Zone

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def has_coordinates_in_range() -> Column:
    return F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)


def has_valid_position() -> Column:
    """Check that coordinates are in range and not (0, 0), which feeds send for unknown positions."""
    return has_coordinates_in_range() & ((F.col("lat") != 0) | (F.col("lon") != 0))


def lookup_zone(zones: Iterable[Zone]) -> Column:
    """Return the name of the first zone whose bounding box contains the row's lat and lon."""
    lat, lon = F.col("lat"), F.col("lon")
    return first_match(
        (
            (
                z.name,
                lat.between(z.lat_min, z.lat_max) & lon.between(z.lon_min, z.lon_max),
            )
            for z in zones
        ),
        otherwise=OTHER_ZONE,
    )


def cartesian_point() -> Column:
    """Convert the row's lat and lon to a Cartesian (x, y, z) struct."""
    lat, lon = F.radians("lat"), F.radians("lon")
    xy_radius = F.cos(lat) * EARTH_RADIUS_M
    return F.struct(
        (xy_radius * F.cos(lon)).alias("x"),
        (xy_radius * F.sin(lon)).alias("y"),
        (F.sin(lat) * EARTH_RADIUS_M).alias("z"),
    )


def arc_length(offsets: Sequence[Column]) -> Column:
    """Convert a chord, given as x, y and z offsets, to a great-circle distance in metres."""
    x, y, z = (F.pow(offset, 2) for offset in offsets)
    half_chord = F.least(F.sqrt(x + y + z) / (2 * EARTH_RADIUS_M), F.lit(1.0))
    return F.asin(half_chord) * (2 * EARTH_RADIUS_M)


def distance_m(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the great-circle distance between two non-null Cartesian points, in whole metres."""
    a, b = as_column(a), as_column(b)
    return F.floor(arc_length([a[axis] - b[axis] for axis in AXES]) + 0.5)


def grid_cell(point: ColumnOrName, cell_size: float | Column) -> Column:
    """Return the cubic grid cell containing a point, as a struct of three integer indices."""
    point = as_column(point)
    return F.struct(*[F.floor(point[axis] / cell_size).alias(axis) for axis in AXES])
