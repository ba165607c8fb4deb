"""Inspect the two export inputs, separately and joined, before anything is filtered or written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.operators.examples import join_top_speeds
from jamline.sources.csv_files import (
    is_blank,
    read_readings,
    read_top_speeds,
    restore_files,
    with_reading_fields,
)
from jamline.sources.tables import READING_FIELDS, load_inputs, load_table

PREVIEW_ROWS = 200


def sensor_coverage(readings: DataFrame, top_speeds: DataFrame) -> DataFrame:
    """Return distinct (sensor, top speed) pairs for the sensors in the readings; the speed is null if unmatched."""
    sensors = readings.select("sensor_id").distinct()
    return (
        join_top_speeds(sensors, top_speeds)
        .select("sensor_id", "max_velocity")
        .distinct()
    )


def first_joined(
    readings: DataFrame, top_speeds: DataFrame, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first joined readings, matched sensors first, using a total order so the preview is deterministic."""
    sort_columns = [
        F.asc_nulls_last(name)
        for name in ("sensor_id_mv", *READING_FIELDS, "max_velocity")
    ]
    return join_top_speeds(readings, top_speeds).orderBy(*sort_columns).limit(n_rows)


def first_covered(
    readings: DataFrame, top_speeds: DataFrame, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of :func:`sensor_coverage`. Shorter ids sort first, so 182 precedes 1000."""
    sort_columns = [F.length("sensor_id"), "sensor_id", "max_velocity"]
    return sensor_coverage(readings, top_speeds).orderBy(*sort_columns).limit(n_rows)


def scan_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded CSV files of readings into nine string columns, preserving the raw values."""
    return read_readings(
        spark, restore_files(load_table(spark, data_dir, "reading_lines"))
    )


def scan_max_velocity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded CSV of top speeds into two string columns."""
    return read_top_speeds(
        spark, restore_files(load_table(spark, data_dir, "max_velocity_lines"))
    )


def name_positional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each non-blank uploaded line into named columns by position, keeping its file id and line number."""
    uploads = load_table(spark, data_dir, "reading_lines")
    return with_reading_fields(uploads.filter(~is_blank(F.col("line_text")))).drop(
        "line_text"
    )


def join_max_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the readings to the top speeds, keeping readings from unmatched sensors."""
    return join_top_speeds(*load_inputs(spark, data_dir))


def project_sensor_max_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the sensor id and top speed of every joined reading."""
    return join_top_speeds(*load_inputs(spark, data_dir)).select(
        "sensor_id", "max_velocity"
    )


def distinct_sensor_max_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every sensor in the readings with the top speeds it would be labelled against."""
    return sensor_coverage(*load_inputs(spark, data_dir))


def preview_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview 200 readings with their top speeds."""
    return first_joined(*load_inputs(spark, data_dir))


def preview_sensor_max_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 200 distinct (sensor, top speed) pairs."""
    return first_covered(*load_inputs(spark, data_dir))
