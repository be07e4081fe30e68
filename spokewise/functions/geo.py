"""Spherical distance and spatial indexing functions. Coordinates are in degrees."""

import math

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.columns import ColumnOrName, as_column, clamp

# One degree is 60 arcminutes of 1.1515 statute miles each; other units are derived from miles.
MILES_PER_DEGREE = 60 * 1.1515
KM_PER_MILE = 1.609344
NAUTICAL_MILES_PER_MILE = 0.8684

METERS_PER_DEGREE = MILES_PER_DEGREE * KM_PER_MILE * 1000
EARTH_RADIUS_METERS = math.degrees(METERS_PER_DEGREE)

# Grid cells are 0.01 x 0.01 degrees.
CELLS_PER_DEGREE = 100

AXES = ("x", "y", "z")


def _as_double(column: ColumnOrName) -> Column:
    return as_column(column).cast("double")


def miles(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return great-circle miles (spherical law of cosines), or null if any coordinate is null."""
    lat1, lon1, lat2, lon2 = map(_as_double, (lat1, lon1, lat2, lon2))
    lat1_rad = F.radians(lat1)
    lat2_rad = F.radians(lat2)
    dlon_rad = F.radians(lon1 - lon2)
    cosine = F.sin(lat1_rad) * F.sin(lat2_rad) + F.cos(lat1_rad) * F.cos(
        lat2_rad
    ) * F.cos(dlon_rad)
    arc_degrees = F.degrees(F.acos(clamp(cosine, -1.0, 1.0)))
    # Rounding error would put identical points up to 10 cm apart. Null matches neither branch.
    coord_delta = F.abs(lat1 - lat2) + F.abs(dlon_rad)
    return F.when(coord_delta > 0, arc_degrees * MILES_PER_DEGREE).when(
        coord_delta == 0, 0.0
    )


def km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance in kilometres."""
    return miles(lat1, lon1, lat2, lon2) * KM_PER_MILE


def distance_meters(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance in metres."""
    return km(lat1, lon1, lat2, lon2) * 1000


def register_distance_function(spark: SparkSession) -> None:
    """Register the temporary SQL function `calculate_distance(lat1, lon1, lat2, lon2, unit)`.

    The unit is 'K' for kilometres, 'N' for nautical miles, and anything else for miles. The
    calculation matches `miles`, and Spark inlines the body, so it adds no overhead.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION calculate_distance(
            lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE, unit STRING) RETURNS DOUBLE
        RETURN CASE
            WHEN lat1 + lon1 + lat2 + lon2 IS NULL THEN NULL
            WHEN lat1 = lat2 AND lon1 = lon2 THEN 0D
            ELSE {MILES_PER_DEGREE}D * degrees(acos(greatest(-1D, least(1D,
                sin(radians(lat1)) * sin(radians(lat2))
                + cos(radians(lat1)) * cos(radians(lat2)) * cos(radians(lon1 - lon2))))))
        END * CASE unit
            WHEN 'K' THEN {KM_PER_MILE}D WHEN 'N' THEN {NAUTICAL_MILES_PER_MILE}D ELSE 1D
        END""")


def has_gps_fix(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check that a position is neither null nor (0, 0), which trackers send without a GPS fix."""
    lat, lon = as_column(lat), as_column(lon)
    return lat.isNotNull() & lon.isNotNull() & ((lat != 0) | (lon != 0))


def map_cell(degrees: ColumnOrName) -> Column:
    """Return the grid cell index of a latitude or longitude."""
    return F.floor(_as_double(degrees) * CELLS_PER_DEGREE)


def cell_centre(index: ColumnOrName) -> Column:
    """Return the latitude or longitude of a grid cell's centre."""
    return (as_column(index) + 0.5) / CELLS_PER_DEGREE


def to_cartesian(
    lat: ColumnOrName, lon: ColumnOrName, prefix: str = ""
) -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian columns `x`, `y` and `z`, in metres.

    Euclidean distances between these points preserve the ordering of great-circle distances, with
    no special cases at the poles or the antimeridian.
    """
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_METERS
    return {
        f"{prefix}x": xy_radius * F.cos(lon_rad),
        f"{prefix}y": xy_radius * F.sin(lon_rad),
        f"{prefix}z": F.sin(lat_rad) * EARTH_RADIUS_METERS,
    }


def cartesian_to_lat_lon() -> list[Column]:
    """Convert the direction vector in columns `x`, `y` and `z` to `lat` and `lon` columns."""
    lat_rad = F.atan2("z", F.hypot("x", "y"))
    lon_rad = F.atan2("y", "x")
    return [F.degrees(lat_rad).alias("lat"), F.degrees(lon_rad).alias("lon")]


def chord_length(arc_meters: ColumnOrName) -> Column:
    """Convert a great-circle distance to its chord length, in metres."""
    diameter = 2 * EARTH_RADIUS_METERS
    return (
        F.sin(F.least(as_column(arc_meters) / diameter, F.lit(math.pi / 2))) * diameter
    )


def hilbert_index(lat: ColumnOrName, lon: ColumnOrName, bits: int = 22) -> Column:
    """Return a position's Hilbert curve index. Close indices correspond to nearby positions."""

    def build_state(x: Column, y: Column, index: Column) -> Column:
        return F.struct(x.alias("x"), y.alias("y"), index.alias("place"))

    def encode_quadrant(acc: Column, bit: Column) -> Column:
        # Reflect the two southern quadrants to keep the curve continuous.
        x_bit = F.getbit(acc.x, bit)
        y_bit = F.getbit(acc.y, bit)
        return (
            F.when(y_bit == 1, build_state(acc.x, acc.y, acc.place * 4 + 1 + x_bit))
            .when(
                x_bit == 1,
                build_state(
                    F.bitwise_not(acc.y), F.bitwise_not(acc.x), acc.place * 4 + 3
                ),
            )
            .otherwise(build_state(acc.y, acc.x, acc.place * 4))
        )

    x, y = (
        F.floor((_as_double(degrees) + 180) / 360 * 2**bits) for degrees in (lon, lat)
    )
    bit_positions = F.sequence(F.lit(bits - 1), F.lit(0))
    return F.aggregate(
        bit_positions, build_state(x, y, F.lit(0).cast("bigint")), encode_quadrant
    ).place


def pairwise_distance_meters(points1: np.ndarray, points2: np.ndarray) -> np.ndarray:
    """Compute pairwise haversine metres between two small (lat, lon) arrays within a Spark task."""
    (lat1, lon1), (lat2, lon2) = (
        np.radians(points1).T[:, :, None],
        np.radians(points2).T,
    )
    lat_term = np.sin((lat1 - lat2) / 2) ** 2
    lon_term = np.sin((lon1 - lon2) / 2) ** 2
    haversine = lat_term + np.cos(lat1) * np.cos(lat2) * lon_term
    return 2 * EARTH_RADIUS_METERS * np.arcsin(np.sqrt(haversine.clip(0, 1)))
