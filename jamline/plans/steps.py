"""Intermediate results of each export step, for tracing how a reading becomes a training line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.clock import epoch_millis
from jamline.functions.features import (
    PASSTHROUGH_FEATURES,
    format_feature,
    feature_values,
)
from jamline.functions.labels import threshold
from jamline.functions.lines import LAYOUTS, tokens
from jamline.functions.parsing import parse_number, parse_time
from jamline.operators.examples import join_top_speeds, load_examples
from jamline.operators.readings import with_time
from jamline.plans.export import SPEED_AND_TIME_SETTINGS
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.tables import READING_FIELDS, load_inputs, load_table


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's raw timestamp and its parsed ``measured_at``, which is null if invalid."""
    readings = load_table(spark, data_dir, "readings")
    return readings.select(
        "sensor_id", "ts", parse_time(F.col("ts")).alias("measured_at")
    )


def filter_time_window(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the readings with a valid timestamp inside the time window."""
    return with_time(load_table(spark, data_dir, "readings"), settings.window).select(
        *READING_FIELDS
    )


def jam_threshold(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the speed below which each joined reading is a jam, or null if its top speed is not numeric."""
    speed_threshold = threshold(
        parse_number(F.col("max_velocity")), settings.jam_factor
    )
    readings, top_speeds = load_inputs(spark, data_dir)
    joined = join_top_speeds(
        readings, top_speeds.withColumn("threshold", speed_threshold)
    )
    return joined.select("sensor_id", "ts", "max_velocity", "threshold")


def label_jam(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each example's label with the measured speed and top speed it is derived from."""
    return load_examples(spark, data_dir, settings).select(
        "sensor_id", "ts", "velocity", "max_velocity", "label"
    )


def select_features(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = SPEED_AND_TIME_SETTINGS
) -> DataFrame:
    """Return each example's label and requested features as numeric columns, in export order."""
    return load_examples(spark, data_dir, settings).select(
        "label", *feature_values(*settings.features)
    )


def features_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's eight passthrough features formatted for export, with null for omitted values."""
    readings = load_table(spark, data_dir, "readings")
    return readings.select(
        *(format_feature(name).alias(name) for name in PASSTHROUGH_FEATURES)
    )


def index_feature_tokens(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each example's ``index:value`` tokens, one column per feature."""
    token_columns = (
        token.alias(name)
        for name, token in zip(settings.features, tokens(settings.features))
    )
    return load_examples(spark, data_dir, settings).select("label", *token_columns)


def format_training_line(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each example's training line in both layouts, without writing any output."""
    line_columns = (
        layout(F.col("label"), settings.features).alias(name)
        for name, layout in LAYOUTS.items()
    )
    return load_examples(spark, data_dir, settings).select(
        "sensor_id", "ts", *line_columns
    )


def feature_epoch_millis(
    spark: SparkSession, data_dir: str, *, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Return each reading's timestamp in epoch milliseconds, interpreted in UTC and in a time zone with DST."""
    measured_at = F.col("measured_at")
    return parse_timestamp(spark, data_dir).select(
        "sensor_id",
        "ts",
        epoch_millis(measured_at).alias("utc_millis"),
        epoch_millis(measured_at, zone).alias("zone_millis"),
    )


def feature_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year of each reading."""
    return _select_calendar_feature(spark, data_dir, "year")


def feature_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month of each reading, 1 to 12."""
    return _select_calendar_feature(spark, data_dir, "month")


def feature_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the month of each reading."""
    return _select_calendar_feature(spark, data_dir, "day")


def feature_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of each reading, 0 to 23."""
    return _select_calendar_feature(spark, data_dir, "hour")


def feature_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute of each reading."""
    return _select_calendar_feature(spark, data_dir, "minute")


def feature_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday of each reading, from 1 for Monday to 7 for Sunday."""
    return _select_calendar_feature(spark, data_dir, "weekday")


def feature_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period of the day of each reading: 1 morning, 2 afternoon, 3 evening, 4 night."""
    return _select_calendar_feature(spark, data_dir, "period")


def _select_calendar_feature(
    spark: SparkSession, data_dir: str, feature_name: str
) -> DataFrame:
    return parse_timestamp(spark, data_dir).select(
        "sensor_id", "ts", *feature_values(feature_name)
    )
