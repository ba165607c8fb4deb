"""Export one training set per sensor, for users who train a model per site."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.parsing import matches_pattern
from jamline.operators.examples import build_labelled_examples, training_line_column
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.filesystem import SharedPath
from jamline.sources.scratch import resolve_output_path, write_table
from jamline.sources.tables import load_inputs
from jamline.sources.training_text import read_partitioned_lines

_READINGS_PER_TASK = 20_000_000
# Limit each file to a fraction of a task's rows, so that hash partitioning balances the load across tasks.
_FILES_PER_TASK = 4


def export_by_sensor(
    readings: DataFrame, top_speeds: DataFrame, settings: ExportSettings, target: str
) -> None:
    """Write each sensor's lines to ``target/lines/sensor=<value>``.

    Numeric ids are used directly as partition values. Other ids may not be path-safe and are hashed; the
    table ``target/sensors`` maps partition values back to ids. A low-volume sensor gets one file, while a hot
    sensor is salted across files and tasks in proportion to its share of the readings.
    """
    spark = readings.sparkSession
    SharedPath(spark, target).require_new()
    sensor_counts = readings.groupBy("sensor_id").agg(F.count("*").alias("n_readings"))
    partition_col = _sensor_partition_value(F.col("sensor_id")).alias("sensor")
    sensors = write_table(sensor_counts.select("*", partition_col), f"{target}/sensors")
    total_readings = sensors.agg(F.sum("n_readings")).first()[0] or 1
    n_tasks = max(
        spark.sparkContext.defaultParallelism, total_readings // _READINGS_PER_TASK
    )
    n_files = F.ceil(F.col("n_readings") / total_readings * n_tasks * _FILES_PER_TASK)
    # Safe to broadcast: fewer than n_tasks * _FILES_PER_TASK sensors can need more than one file.
    hot_keys = sensors.filter(n_files > 1).select("sensor_id", n_files.alias("n_files"))
    salt = F.pmod(
        F.xxhash64("ts", "input_split"), F.coalesce("n_files", F.lit(1))
    ).alias("salt")
    examples = build_labelled_examples(readings, top_speeds, settings).withColumn(
        "input_split", F.spark_partition_id()
    )
    lines = examples.join(F.broadcast(hot_keys), "sensor_id", "left").select(
        partition_col, salt, training_line_column(settings)
    )
    lines.repartition(n_tasks, "sensor", "salt").drop("salt").write.partitionBy(
        "sensor"
    ).text(f"{target}/lines")


def read_by_sensor(spark: SparkSession, target: str) -> DataFrame:
    """Read every ``line`` of a per-sensor export, with the original ``sensor_id`` of its partition."""
    sensors = spark.read.schema("sensor string, sensor_id string").parquet(
        f"{target}/sensors"
    )
    return (
        read_partitioned_lines(spark, f"{target}/lines", "sensor")
        .join(sensors, "sensor")
        .select("sensor_id", "line")
    )


def _sensor_partition_value(sensor_id: Column) -> Column:
    return F.when(matches_pattern(sensor_id, "[0-9]{1,32}"), sensor_id).otherwise(
        F.sha2(sensor_id, 256)
    )


def export_per_sensor(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Write a separate training set for every sensor and return all their lines."""
    target = resolve_output_path(spark, target, "per-sensor")
    export_by_sensor(*load_inputs(spark, data_dir), settings, target)
    return read_by_sensor(spark, target)
