"""Export a training set: join, filter, label, encode and write, in one pass over the readings."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.features import FEATURES
from jamline.functions.lines import line_count_aggs
from jamline.operators.examples import build_training_lines
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.csv_files import read_csv_inputs, restore_files
from jamline.sources.scratch import resolve_output_path
from jamline.sources.tables import load_inputs, load_table
from jamline.sources.training_text import (
    read_lines,
    format_run_timestamp,
    timestamped_path,
    write_lines,
)

# Run times and jam factors of one morning's exports. The first and last format to the same run timestamp.
MORNING_RUNS = (
    (datetime(2017, 2, 5, 1, 11), 0.3),
    (datetime(2017, 2, 5, 9, 7), 0.5),
    (datetime(2017, 2, 5, 11, 1), 0.7),
)

# Defaults for the named exports that do not use DEFAULT_SETTINGS.
SPEED_AND_TIME_SETTINGS = ExportSettings(
    features=["hour", "weekday", "period", "velocity"]
)
_ALL_FEATURES_SETTINGS = ExportSettings(features=FEATURES)
_LABELS_ONLY_SETTINGS = ExportSettings(features=())
_HOUR_ONLY_SETTINGS = ExportSettings(features=["hour"])
_PADDED_SETTINGS = ExportSettings(
    features=["sensor_id", "hour", "registration", "rainfall", "completeness"],
    layout="padded",
)
_TIME_WINDOW_SETTINGS = ExportSettings.parse(
    "0.55",
    "latitude;velocity;hour;completeness;hour",
    "2012-02-29T18:00:00",
    "2013-10-27T02:30:00",
)


def export(
    readings: DataFrame, top_speeds: DataFrame, settings: ExportSettings, target: str
) -> DataFrame:
    """Write the training set to a new text directory and return its lines. Fails if the target exists."""
    write_lines(build_training_lines(readings, top_speeds, settings), target)
    return read_lines(readings.sparkSession, target)


def export_csv(
    spark: SparkSession,
    readings_path: str,
    top_speeds_path: str,
    target: str,
    settings: ExportSettings,
) -> DataFrame:
    """Export from two CSV inputs to a text directory. All three paths are validated before any row is read."""
    return export(
        *read_csv_inputs(spark, readings_path, top_speeds_path), settings, target
    )


def export_runs(
    readings: DataFrame,
    top_speeds: DataFrame,
    runs: Sequence[tuple[datetime, ExportSettings]],
    prefix: str,
) -> DataFrame:
    """Export once per (run time, settings) pair, each to a directory named after its run timestamp.

    A run is skipped if its directory already exists. Returns one row per run: ``run_no``, ``stamp``,
    ``written``, and the final line and jam counts of its directory.
    """
    summaries = []
    for run_no, (run_time, settings) in enumerate(runs, start=1):
        run_dir = timestamped_path(prefix, run_time)
        try:
            export(readings, top_speeds, settings, run_dir)
            written = True
        except FileExistsError:
            written = False
        run_metadata = {
            "run_no": run_no,
            "stamp": format_run_timestamp(run_time),
            "written": written,
        }
        metadata_columns = [
            F.lit(value).alias(name) for name, value in run_metadata.items()
        ]
        summaries.append(
            read_lines(readings.sparkSession, run_dir).select(
                *metadata_columns, *line_count_aggs()
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def build_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Export the whole archive as a labelled training set of time and weather features."""
    return export(
        *load_inputs(spark, data_dir),
        settings,
        resolve_output_path(spark, target, "training-set"),
    )


def export_all_features(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = _ALL_FEATURES_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Export the whole archive with all sixteen features."""
    return export(
        *load_inputs(spark, data_dir),
        settings,
        resolve_output_path(spark, target, "all-features"),
    )


def export_labels_only(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = _LABELS_ONLY_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Export a minimal training set with labels and no features."""
    return export(
        *load_inputs(spark, data_dir),
        settings,
        resolve_output_path(spark, target, "labels"),
    )


def export_padded_layout(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = _PADDED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Export in the padded layout, for consumers that look up features by position."""
    return export(
        *load_inputs(spark, data_dir),
        settings,
        resolve_output_path(spark, target, "padded"),
    )


def export_time_window(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = _TIME_WINDOW_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Export one time window with a user-specified jam factor and features."""
    return export(
        *load_inputs(spark, data_dir),
        settings,
        resolve_output_path(spark, target, "time-window"),
    )


def export_from_csv_files(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = SPEED_AND_TIME_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Export directly from the uploaded CSV files of readings and top speeds."""
    readings_path = restore_files(load_table(spark, data_dir, "reading_lines"))
    top_speeds_path = restore_files(load_table(spark, data_dir, "max_velocity_lines"))
    return export_csv(
        spark,
        readings_path,
        top_speeds_path,
        resolve_output_path(spark, target, "from-csv"),
        settings,
    )


def export_current_run(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Export a training set to a subdirectory of the target named after the current time."""
    run_dir = timestamped_path(
        f"{resolve_output_path(spark, target, 'runs')}/", datetime.now()
    )
    return export(*load_inputs(spark, data_dir), settings, run_dir)


def export_run_stamped(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = _HOUR_ONLY_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Export each of ``MORNING_RUNS`` with its own jam factor, never overwriting an earlier run."""
    runs = [
        (run_time, replace(settings, jam_factor=jam_factor))
        for run_time, jam_factor in MORNING_RUNS
    ]
    return export_runs(
        *load_inputs(spark, data_dir),
        runs,
        f"{resolve_output_path(spark, target, 'runs')}/",
    )
