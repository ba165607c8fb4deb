"""Spatial self-join on great-circle distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamline.functions.geo import to_cartesian, haversine_distance_m

_AXES = ["x", "y", "z"]


def find_nearby_pairs(locations: DataFrame, max_distance_m: float) -> DataFrame:
    """Return ``sensor_a``, ``sensor_b`` and ``distance_m`` for each sensor pair at most ``max_distance_m`` apart.

    Locations are bucketed into a 3D grid with cell size ``max_distance_m`` and compared only within the same or
    adjacent cells. A chord is never longer than its arc, so no pair is missed.

    Args:
        locations: One row per ``sensor_id``, with ``lat`` and ``lon``.
        max_distance_m: Maximum great-circle distance in metres.
    """
    position = to_cartesian(F.col("lat"), F.col("lon"))
    grid_df = locations.select(
        "sensor_id",
        "lat",
        "lon",
        *(F.floor(coordinate / max_distance_m) for coordinate in position)
    )
    probe_df = grid_df.toDF("sensor_a", "lat_a", "lon_a", *_AXES)
    for axis in _AXES:
        probe_df = probe_df.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
    distance = haversine_distance_m(
        F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")
    )
    return (
        probe_df.join(grid_df.toDF("sensor_b", "lat_b", "lon_b", *_AXES), _AXES)
        .select("sensor_a", "sensor_b", distance.alias("distance_m"))
        .filter(
            (F.col("sensor_a") < F.col("sensor_b"))
            & (F.col("distance_m") <= max_distance_m)
        )
    )
