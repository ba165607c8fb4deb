"""Label-independent reports on traffic volume, speed and coverage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamline.functions.clock import (
    FIVE_MINUTES,
    HOUR,
    QUARTER_HOUR,
    time_slot_index,
    slot_start,
)
from jamline.functions.features import feature_values
from jamline.operators.readings import (
    filter_positive_speed_series,
    filter_sensor_series,
)
from jamline.operators.rollups import calendar_rollup
from jamline.settings import ARCHIVE_SPAN, DEFAULT_SETTINGS, ExportSettings, TimeWindow
from jamline.sources.tables import load_table


def aggregate_hourly(
    readings: DataFrame, window: TimeWindow = ARCHIVE_SPAN
) -> DataFrame:
    """Compute reading, five-minute slot and vehicle counts, mean speed and completeness per sensor and hour.

    Covered slots are tracked in a bitmask, so the aggregation needs only one shuffle.
    """
    features_df = filter_sensor_series(readings, window).select(
        "sensor_id",
        time_slot_index(F.col("measured_at"), HOUR).alias("hour_start"),
        *feature_values("minute", "registration", "velocity", "completeness"),
    )
    vehicles = F.when(F.col("registration") > 0, F.col("registration"))
    vehicles_with_speed = F.when(F.col("velocity") > 0, vehicles)
    hourly_df = features_df.groupBy("sensor_id", "hour_start").agg(
        F.count("*").alias("n_readings"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1, CAST(minute / 5 AS int))"))).alias(
            "n_slots"
        ),
        F.coalesce(F.sum(vehicles), F.lit(0.0)).alias("vehicles"),
        (
            F.sum(vehicles_with_speed * F.col("velocity")) / F.sum(vehicles_with_speed)
        ).alias("mean_velocity"),
        F.avg("completeness").alias("mean_completeness"),
    )
    return hourly_df.withColumn("hour_start", slot_start(F.col("hour_start"), HOUR))


def resample_speeds(
    readings: DataFrame,
    max_gap: timedelta = QUARTER_HOUR,
    window: TimeWindow = ARCHIVE_SPAN,
) -> DataFrame:
    """Resample each sensor's finite, positive speeds to a mean ``velocity`` per five-minute slot.

    Missing slots are linearly interpolated, with ``n_readings`` 0, if the surrounding measured slots start at most
    ``max_gap`` apart. Aggregating first limits the window function to one row per slot at any reporting rate.
    """
    slot = F.col("slot")
    velocity = F.col("velocity")
    step = F.col("step")
    sensor_window = Window.partitionBy("sensor_id").orderBy(slot)
    gap = F.lead(slot).over(sensor_window) - slot
    interpolated = velocity + (F.col("next_velocity") - velocity) * (
        step / F.col("n_steps")
    )
    return (
        filter_positive_speed_series(readings, window)
        .groupBy(
            "sensor_id",
            time_slot_index(F.col("measured_at"), FIVE_MINUTES).alias("slot"),
        )
        .agg(F.count("*").alias("n_readings"), F.avg("speed").alias("velocity"))
        .withColumn("n_steps", F.when(gap <= max_gap // FIVE_MINUTES, gap).otherwise(1))
        .withColumn("next_velocity", F.lead(velocity).over(sensor_window))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("n_steps") - 1)))
        .select(
            "sensor_id",
            slot_start(slot + step, FIVE_MINUTES).alias("slot_start"),
            F.when(step == 0, F.col("n_readings")).otherwise(0).alias("n_readings"),
            F.when(step == 0, velocity).otherwise(interpolated).alias("velocity"),
        )
    )


def estimate_speed_percentiles(
    readings: DataFrame, accuracy: int = 1000, window: TimeWindow = ARCHIVE_SPAN
) -> DataFrame:
    """Estimate ``p15``, ``p50`` and ``p85`` of each sensor's positive speeds, to within ``1 / accuracy`` in rank."""
    positive_speeds_df = filter_positive_speed_series(readings, window)
    percentiles = (15, 50, 85)
    estimates = F.percentile_approx(
        "speed", [percentile / 100 for percentile in percentiles], accuracy
    )
    return positive_speeds_df.groupBy("sensor_id").agg(
        F.count("*").alias("n_readings"),
        *(
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def estimate_coverage(
    readings: DataFrame, precision: int = 14, window: TimeWindow = ARCHIVE_SPAN
) -> DataFrame:
    """Estimate distinct sensor and sensor-hour counts by month, by year and overall.

    Monthly theta sketches are unioned to produce the higher rollup levels. A sketch keeps the
    ``2 ** precision`` smallest hashes: it is exact up to that count, has a standard error below 1% beyond it,
    and is unaffected by row order or duplicates.
    """
    hour = time_slot_index(F.col("measured_at"), HOUR)
    hash_keys = {
        "approx_sensors": F.xxhash64("sensor_id"),
        "approx_sensor_hours": F.xxhash64("sensor_id", hour),
    }
    sketches = (
        F.theta_sketch_agg(key, precision).alias(name)
        for name, key in hash_keys.items()
    )
    by_month = filter_sensor_series(readings, window).groupBy(
        *feature_values("year", "month")
    )
    monthly_df = by_month.agg(F.count("*").alias("n"), *sketches)
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, precision)).alias(name)
        for name in hash_keys
    )
    return calendar_rollup(monthly_df, F.sum("n").alias("n_readings"), *estimates)


def hourly_sensor_traffic(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the readings into hourly volume, speed and coverage per sensor."""
    return aggregate_hourly(
        load_table(spark, data_dir, "readings"), window=settings.window
    )


def regular_speed_series(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resample each sensor's speeds to five-minute intervals, interpolating short gaps but not outages."""
    return resample_speeds(
        load_table(spark, data_dir, "readings"), window=settings.window
    )


def approx_speed_percentiles(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each sensor's slow, median and free-flow speed, a more robust baseline than its top speed."""
    return estimate_speed_percentiles(
        load_table(spark, data_dir, "readings"), window=settings.window
    )


def approx_monthly_coverage(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct sensors and sensor-hours per month, per year and for the whole archive."""
    return estimate_coverage(
        load_table(spark, data_dir, "readings"), window=settings.window
    )
