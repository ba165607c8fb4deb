"""Jobs that derive the top-speed table, merge revisions into it, and label readings against its history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.labels import is_jam, label
from jamline.operators.examples import build_labelled_examples
from jamline.operators.readings import (
    filter_positive_speed_series,
    filter_sensor_series,
    with_speed,
)
from jamline.operators.revisions import (
    get_latest_revisions,
    merge_revisions,
    with_effective_top_speed,
)
from jamline.settings import ARCHIVE_SPAN, DEFAULT_SETTINGS, ExportSettings, TimeWindow
from jamline.sources.csv_files import write_top_speeds
from jamline.sources.scratch import materialize, resolve_output_path
from jamline.sources.tables import TOP_SPEED_SCHEMA, load_inputs, load_table
from jamline.sources.versioned import VersionedTable


def compute_observed_top_speeds(
    readings: DataFrame, window: TimeWindow = ARCHIVE_SPAN
) -> DataFrame:
    """Return each sensor's maximum finite positive speed, when it was first reached, and the number of readings used.

    Empty sensor ids are excluded because the CSV output cannot distinguish them from null.
    """
    valid_readings = filter_positive_speed_series(readings, window).filter(
        F.col("sensor_id") != ""
    )
    earliest_max = F.min(F.struct((-F.col("speed")).alias("negated"), "measured_at"))
    return valid_readings.groupBy(F.col("sensor_id").alias("sensor_id_mv")).agg(
        (-earliest_max["negated"]).alias("max_velocity"),
        earliest_max["measured_at"].alias("reached_at"),
        F.count("*").alias("n_readings"),
    )


def compare_label_counts(
    readings: DataFrame,
    before: DataFrame,
    after: DataFrame,
    sensors: DataFrame,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add example and jam counts under two versions of the top-speed table to ``sensors`` (keyed by ``sensor_id_mv``).

    The two versions are unioned before the join, so the readings are scanned only once.
    """
    all_top_speeds = before.withColumn("revised", F.lit(False)).unionByName(
        after.withColumn("revised", F.lit(True))
    )
    revised, jam = F.col("revised"), F.col("jam")
    conditions = {
        "n_before": ~revised,
        "jams_before": ~revised & jam,
        "n_after": revised,
        "jams_after": revised & jam,
    }
    counts = (
        build_labelled_examples(
            readings,
            all_top_speeds.join(sensors, "sensor_id_mv", "left_semi"),
            settings,
        )
        .groupBy("sensor_id_mv")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return sensors.join(counts, "sensor_id_mv", "left").fillna(0, list(conditions))


def label_point_in_time(
    readings: DataFrame,
    top_speeds: DataFrame,
    revisions: DataFrame,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return examples labelled against the single top speed in effect at their measurement time."""
    valid_readings = with_speed(filter_sensor_series(readings, settings.window))
    jam = is_jam(F.col("speed"), F.col("top_speed"), settings.jam_factor)
    joined = with_effective_top_speed(
        valid_readings, top_speeds, revisions, settings.window
    )
    return joined.withColumns({"jam": jam, "label": label(jam)})


def derive_max_velocities(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None
) -> DataFrame:
    """Derive each sensor's top speed from its readings and write the result in the CSV format that exports read."""
    top_speeds = materialize(
        compute_observed_top_speeds(
            load_table(spark, data_dir, "readings"), settings.window
        )
    )
    write_top_speeds(top_speeds, resolve_output_path(spark, target, "top-speeds"))
    return top_speeds


def relabel_after_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None
) -> DataFrame:
    """Merge pending revisions into the stored top-speed table and report how the revised sensors' labels change."""
    readings, top_speeds = load_inputs(spark, data_dir)
    revisions = load_table(spark, data_dir, "max_velocity_revisions")
    table = VersionedTable(
        spark,
        resolve_output_path(spark, target, "revised-top-speeds"),
        TOP_SPEED_SCHEMA,
    )
    table.replace(
        merge_revisions(table.read() if table.version else top_speeds, revisions)
    )
    revised_sensors = get_latest_revisions(revisions).select(
        "sensor_id_mv", F.col("top_speed").alias("new_max_velocity")
    )
    label_changes = compare_label_counts(
        readings, top_speeds, table.read(), revised_sensors, settings
    )
    return label_changes.withColumnRenamed("sensor_id_mv", "sensor_id")


def label_as_of_revisions(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each reading against the top speed in effect at its measurement time."""
    revisions = load_table(spark, data_dir, "max_velocity_revisions")
    return label_point_in_time(
        *load_inputs(spark, data_dir), revisions, settings
    ).select(
        "sensor_id",
        "ts",
        "velocity",
        F.col("top_speed").alias("max_velocity"),
        "revision_id",
        "label",
    )
