"""Filters that keep valid readings and add typed columns alongside the raw string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamline.functions.parsing import (
    prevent_inlining,
    is_positive,
    parse_integer,
    parse_number,
    parse_time,
)
from jamline.settings import ARCHIVE_SPAN, SENSOR_ID_RANGE, TimeWindow


def is_in_window(raw_ts: Column, window: TimeWindow) -> Column:
    """Return whether a valid timestamp string falls within the window.

    Lexicographic comparison matches chronological order when the lower bound has the fewest fractional digits and
    the upper bound the most. Comparing strings enables predicate pushdown, so the reader skips rows and row groups.
    """
    lower_bound = window.start.isoformat(" ", "microseconds").rstrip("0").rstrip(".")
    upper_bound = window.end.isoformat(" ", "microseconds") + "999"
    return raw_ts.between(lower_bound, upper_bound)


def is_network_sensor(
    sensor_id: Column, id_range: tuple[int, int] = SENSOR_ID_RANGE
) -> Column:
    """Return whether the id parses as an integer in the network's id range. The result is never null."""
    return F.coalesce(parse_integer(sensor_id).between(*id_range), F.lit(False))


def with_time(
    readings: DataFrame, window: TimeWindow | None = ARCHIVE_SPAN
) -> DataFrame:
    """Parse ``ts`` into ``measured_at`` and keep readings with a valid timestamp in the window (unbounded if ``None``)."""
    ts = F.col("ts")
    candidates = (
        readings if window is None else readings.filter(is_in_window(ts, window))
    )
    return _with_non_null_column(candidates, "measured_at", parse_time(ts))


def filter_sensor_series(
    readings: DataFrame, window: TimeWindow | None = ARCHIVE_SPAN
) -> DataFrame:
    """Keep readings with a non-null sensor id and apply :func:`with_time`."""
    return with_time(readings.filter(F.col("sensor_id").isNotNull()), window)


def with_speed(readings: DataFrame) -> DataFrame:
    """Parse ``velocity`` into ``speed`` and drop non-numeric readings. NaN and infinite values are kept."""
    return _with_non_null_column(readings, "speed", parse_number(F.col("velocity")))


def filter_positive_speed_series(
    readings: DataFrame, window: TimeWindow = ARCHIVE_SPAN
) -> DataFrame:
    """Apply :func:`filter_sensor_series` and keep readings with a finite, positive ``speed``."""
    return with_speed(filter_sensor_series(readings, window)).filter(
        is_positive(F.col("speed"))
    )


def with_position(readings: DataFrame) -> DataFrame:
    """Parse coordinates into ``lat`` and ``lon`` and keep readings where both are in the valid range."""
    with_lat = _with_non_null_column(readings, "lat", parse_number(F.col("latitude")))
    with_lat_lon = _with_non_null_column(
        with_lat, "lon", parse_number(F.col("longitude"))
    )
    return with_lat_lon.filter((F.abs("lat") <= 90) & (F.abs("lon") <= 180))


def _with_non_null_column(readings: DataFrame, name: str, value: Column) -> DataFrame:
    return readings.withColumn(name, prevent_inlining(value)).filter(
        F.col(name).isNotNull()
    )
