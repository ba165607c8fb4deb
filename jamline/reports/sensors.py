"""Sensor health reports: outages, stuck values and reported positions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamline.functions.clock import QUARTER_HOUR, seconds_between, time_slot_index
from jamline.functions.parsing import is_finite
from jamline.operators.readings import filter_sensor_series, with_position, with_speed
from jamline.operators.runs import find_state_runs
from jamline.settings import ARCHIVE_SPAN, DEFAULT_SETTINGS, ExportSettings, TimeWindow
from jamline.sources.scratch import materialize
from jamline.sources.tables import load_table


def find_outages(
    readings: DataFrame,
    max_gap: timedelta = QUARTER_HOUR,
    window: TimeWindow = ARCHIVE_SPAN,
) -> DataFrame:
    """Return gaps longer than ``max_gap`` between a sensor's consecutive timestamps.

    Such a gap cannot fit inside a slot of length ``max_gap``, so each slot is pre-aggregated to its first and last
    timestamp before the shuffle. The window function then processes one row per slot, regardless of reporting frequency.
    """
    slot_bounds = (
        filter_sensor_series(readings, window)
        .groupBy("sensor_id", time_slot_index(F.col("measured_at"), max_gap))
        .agg(
            F.min("measured_at").alias("next_seen"),
            F.max("measured_at").alias("slot_end"),
        )
    )
    last_seen = F.lag("slot_end").over(
        Window.partitionBy("sensor_id").orderBy("next_seen")
    )
    return (
        slot_bounds.select("sensor_id", last_seen.alias("last_seen"), "next_seen")
        .filter(F.col("next_seen") > F.col("last_seen") + F.lit(max_gap))
        .withColumn(
            "gap_seconds", seconds_between(F.col("last_seen"), F.col("next_seen"))
        )
    )


def find_stuck_runs(
    readings: DataFrame,
    min_run_length: int = 6,
    max_gap: timedelta = QUARTER_HOUR,
    window: TimeWindow = ARCHIVE_SPAN,
) -> DataFrame:
    """Return runs of at least ``min_run_length`` consecutive timestamps with the same finite, non-zero speed.

    Zero speeds indicate an empty road, not a fault. If a timestamp has several speeds, the minimum is used.
    """
    speed_states = (
        with_speed(filter_sensor_series(readings, window))
        .filter(is_finite(F.col("speed")))
        .groupBy("sensor_id", "measured_at")
        .agg(F.min("speed").alias("speed"))
        .withColumn("state", F.col("speed"))
    )
    runs = find_state_runs(
        speed_states,
        max_gap,
        keep=(F.col("n_times") >= min_run_length) & (F.col("state") != 0),
    )
    return runs.select(
        "sensor_id", "first_ts", "last_ts", F.col("state").alias("velocity"), "n_times"
    )


def summarise_positions(
    readings: DataFrame, window: TimeWindow = ARCHIVE_SPAN
) -> DataFrame:
    """Return each sensor's distinct positions, with ``is_main`` marking the most frequent one.

    Ties are broken by lowest latitude, then lowest longitude. A sensor with GPS drift can have as many positions as
    readings, so the main position is aggregated and joined back to avoid ranking them all in a single task.
    """
    positions = materialize(
        with_position(filter_sensor_series(readings, window))
        .groupBy(
            "sensor_id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")
        )
        .agg(
            F.count("*").alias("n_readings"),
            F.min("measured_at").alias("first_ts"),
            F.max("measured_at").alias("last_ts"),
        )
    )
    sort_key = F.struct((-F.col("n_readings")).alias("rarity"), "latitude", "longitude")
    main_positions = positions.groupBy("sensor_id").agg(F.min(sort_key).alias("best"))
    return positions.join(main_positions, "sensor_id").select(
        *positions.columns, (sort_key == F.col("best")).alias("is_main")
    )


def sensor_outages(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each sensor's reporting gaps longer than 15 minutes."""
    return find_outages(load_table(spark, data_dir, "readings"), window=settings.window)


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find sensors stuck at a constant speed, which produces incorrect labels."""
    return find_stuck_runs(
        load_table(spark, data_dir, "readings"), window=settings.window
    )


def sensor_positions(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each sensor's reported positions to reveal relocations and outlier coordinates."""
    return summarise_positions(
        load_table(spark, data_dir, "readings"), window=settings.window
    )
