"""Data quality checks on both inputs, for records that an export would drop, duplicate or write with invalid values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions import moments
from jamline.functions.features import PASSTHROUGH_FEATURES
from jamline.functions.parsing import parse_finite, parse_time
from jamline.operators.readings import (
    is_network_sensor,
    is_in_window,
    filter_sensor_series,
)
from jamline.operators.repeated_keys import filter_duplicate_candidates
from jamline.operators.rollups import explode_with_position, map_positions_to_names
from jamline.session import shuffle_tasks_of
from jamline.settings import ARCHIVE_SPAN, SENSOR_ID_RANGE, TimeWindow
from jamline.sources.scratch import materialize
from jamline.sources.tables import MEASUREMENTS, load_inputs, load_table

# Spark sizes tasks by compressed bytes. When grouping keys are nearly unique, a task holds about 10x that in memory.
_GROUPING_TASK_SIZE = "8m"


def flag_times(readings: DataFrame, span: TimeWindow = ARCHIVE_SPAN) -> DataFrame:
    """Add ``parsed_ts`` (null for an invalid timestamp) and ``in_span`` (never null)."""
    ts = F.col("ts")
    parsed = readings.withColumn("parsed_ts", parse_time(ts))
    return parsed.withColumn(
        "in_span", F.col("parsed_ts").isNotNull() & is_in_window(ts, span)
    )


def flag_sensor_ids(
    readings: DataFrame, id_range: tuple[int, int] = SENSOR_ID_RANGE
) -> DataFrame:
    """Return each distinct raw sensor id, including null, with an ``in_range`` flag and its reading count."""
    in_range = is_network_sensor(F.col("sensor_id"), id_range)
    return readings.groupBy("sensor_id").agg(
        in_range.alias("in_range"), F.count("*").alias("n_readings")
    )


def profile_fields(readings: DataFrame) -> DataFrame:
    """Count null, empty, finite and other values per passthrough field, with summary statistics for the finite ones."""
    text, value = F.col("text"), F.col("value")
    conditions = {
        "n_null": text.isNull(),
        "n_empty": text == "",
        "n_finite": value.isNotNull(),
        "n_other": (text != "") & value.isNull(),
    }
    profile = (
        readings.select(explode_with_position(F.array(*PASSTHROUGH_FEATURES), "text"))
        .withColumn("value", parse_finite(text))
        .groupBy("pos")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            moments.mean(value).alias("mean_value"),
            moments.standard_deviation(value).alias("stddev_value"),
            F.max(F.length(text)).alias("max_length"),
        )
    )
    return map_positions_to_names(
        profile, "field", PASSTHROUGH_FEATURES, list(conditions)
    )


def audit_top_speeds(readings: DataFrame, top_speeds: DataFrame) -> DataFrame:
    """Validate the top-speed entries of each sensor in either input and count the readings above its top speed.

    ``status`` is the first match of ``unused`` (no readings), ``missing`` (no entries), ``unusable`` (no finite
    positive entry), ``conflicting`` (valid entries differ), ``repeated`` and ``ok``.
    """
    top_speed = parse_finite(F.col("max_velocity"))
    valid_top_speed = F.when(top_speed > 0, top_speed)
    top_speed_stats = top_speeds.groupBy(F.col("sensor_id_mv").alias("sensor_id")).agg(
        F.count("*").alias("n_entries"),
        F.min(valid_top_speed).alias("listed_min"),
        F.max(valid_top_speed).alias("listed_max"),
    )
    exceeds_top_speed = parse_finite(F.col("velocity")) > F.col("listed_max")
    reading_counts = (
        readings.join(top_speed_stats, "sensor_id", "left")
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(exceeds_top_speed).alias("n_faster"),
        )
    )
    status = (
        F.when(F.col("n_readings") == 0, "unused")
        .when(F.col("n_entries") == 0, "missing")
        .when(F.col("listed_max").isNull(), "unusable")
        .when(F.col("listed_min") < F.col("listed_max"), "conflicting")
        .when(F.col("n_entries") > 1, "repeated")
        .otherwise("ok")
    )
    n_faster = F.when(F.col("listed_max").isNotNull(), F.col("n_faster"))
    return (
        reading_counts.join(top_speed_stats, "sensor_id", "full")
        .filter(F.col("sensor_id").isNotNull())
        .fillna(0, ["n_readings", "n_entries", "n_faster"])
        .withColumns({"status": status, "n_faster": n_faster})
        .select(
            "sensor_id", "status", "n_readings", "n_entries", "listed_max", "n_faster"
        )
    )


def find_duplicate_timestamps(readings: DataFrame) -> DataFrame:
    """Return duplicate timestamps per sensor. ``n_versions`` is 1 for exact duplicates and higher for conflicts.

    Most (sensor, timestamp) keys are unique, so they are filtered out before any measurements are held for comparison.
    The result is eagerly materialized to a scratch table.
    """
    series = filter_sensor_series(readings, window=None)
    with shuffle_tasks_of(readings.sparkSession, _GROUPING_TASK_SIZE):
        candidates = filter_duplicate_candidates(
            series, ["sensor_id", "measured_at"], _GROUPING_TASK_SIZE
        )
        return materialize(_summarise_duplicates(candidates))


def _summarise_duplicates(series: DataFrame) -> DataFrame:
    version_counts = series.groupBy("sensor_id", "measured_at", *MEASUREMENTS).count()
    speed = parse_finite(F.col("velocity"))
    return (
        version_counts.groupBy("sensor_id", F.col("measured_at").alias("ts"))
        .agg(
            F.sum("count").alias("n_readings"),
            F.count("*").alias("n_versions"),
            F.min(speed).alias("lowest_velocity"),
            F.max(speed).alias("highest_velocity"),
        )
        .filter(F.col("n_readings") > 1)
    )


def check_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reading's timestamp and flag whether it is within the time range that exports accept."""
    return flag_times(load_table(spark, data_dir, "readings").select("sensor_id", "ts"))


def check_sensor_id_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sensor ids that are not integers in the network's range, and count the readings per id."""
    return flag_sensor_ids(load_table(spark, data_dir, "readings"))


def reading_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the passthrough fields to show which features would be missing from an export."""
    return profile_fields(load_table(spark, data_dir, "readings"))


def max_velocity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose listed top speed is missing, invalid, duplicated or lower than their measured speeds."""
    return audit_top_speeds(*load_inputs(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate timestamps per sensor, distinguishing exact duplicates from conflicting readings."""
    return find_duplicate_timestamps(load_table(spark, data_dir, "readings"))
