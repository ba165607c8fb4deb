"""Exports that quarantine or report readings that cannot be labelled, instead of dropping them silently."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.features import TIME_OF_WEEK
from jamline.functions.lines import line_count_aggs
from jamline.operators.examples import (
    LABELLED,
    OUTSIDE_WINDOW,
    REJECTION_REASONS,
    build_labelled_examples,
    label_outcomes,
    training_line_column,
    with_outcome,
)
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.csv_files import is_blank, with_reading_fields
from jamline.sources.filesystem import SharedPath
from jamline.sources.scratch import resolve_output_path, write_table
from jamline.sources.tables import load_inputs, load_table
from jamline.sources.training_text import read_lines, write_lines


def export_and_quarantine(
    readings: DataFrame, top_speeds: DataFrame, settings: ExportSettings, target: str
) -> DataFrame:
    """Write the training set to ``target/lines`` and the rejected readings to the table ``target/quarantine``.

    In a single pass, each reading is exported, rejected or filtered out as outside the window. Returns the
    quarantine table: the raw rejected readings, each with a ``reason``.
    """
    spark = readings.sparkSession
    outcome = F.col("outcome")
    root = SharedPath(spark, target)
    for name in ("lines", "quarantine"):
        (root / name).require_new()
    classified = with_outcome(
        readings, top_speeds, replace(settings, strict=False)
    ).filter(outcome != OUTSIDE_WINDOW)
    rejected_record = F.struct(*readings.columns, outcome.alias("reason"))
    routed = label_outcomes(classified, settings).select(
        F.when(outcome == LABELLED, training_line_column(settings))
        .otherwise(F.to_json(rejected_record))
        .alias("line"),
        (outcome == LABELLED).alias("labelled"),
    )
    staging_path = root.new_temporary_folder("_draft") / "routed"
    routed.write.partitionBy("labelled").text(str(staging_path))
    labelled_path = staging_path / "labelled=true"
    rejected_path = staging_path / "labelled=false"
    labelled_path.make_folder()
    rejected_path.make_folder()
    parsed = F.from_json("line", classified.select(rejected_record).schema[0].dataType)
    quarantine = write_table(
        read_lines(spark, str(rejected_path)).select(F.inline(F.array(parsed))),
        f"{target}/quarantine",
    )
    labelled_path.move_to(root / "lines")
    return quarantine


def export_valid_files(
    uploads: DataFrame, top_speeds: DataFrame, settings: ExportSettings, target: str
) -> DataFrame:
    """Export only the uploaded files that pass validation: a single rejected reading fails the whole file.

    ``target/files`` stores each file's validation result, with the number, text and rejection reason of its first
    invalid line. ``target/lines`` stores the training text of the valid files, and the table ``target/origins`` each
    line's source ``file_id`` and ``line_no``. Validation uses aggregates, so no task holds a whole file in memory.

    Args:
        uploads: Rows of ``file_id``, ``line_no`` and ``line_text``, the raw CSV line of a reading.

    Returns:
        Per file: ``status`` (``written`` or ``failed``), ``n_rows``, ``n_offending``, ``n_lines`` and ``n_jams``.
    """
    readings = with_reading_fields(uploads)
    file_results = write_table(
        _validate_files(readings, top_speeds, settings), f"{target}/files"
    )
    valid_readings = with_reading_fields(
        uploads.join(
            file_results.filter(F.col("status") == "failed"), "file_id", "left_anti"
        )
    )
    examples = build_labelled_examples(
        valid_readings, top_speeds, replace(settings, strict=False)
    )
    lines = write_table(
        examples.select("file_id", "line_no", training_line_column(settings)),
        f"{target}/origins",
    )
    write_lines(lines, f"{target}/lines")
    return (
        file_results.select("file_id", "status", "n_rows", "n_offending")
        .join(lines.groupBy("file_id").agg(*line_count_aggs()), "file_id", "left")
        .fillna(0, ["n_lines", "n_jams"])
    )


def _validate_files(
    readings: DataFrame, top_speeds: DataFrame, settings: ExportSettings
) -> DataFrame:
    is_data_row = ~is_blank(F.col("line_text"))
    is_rejected = is_data_row & F.col("reason").isin(*REJECTION_REASONS)
    return (
        with_outcome(readings, top_speeds, replace(settings, strict=True))
        .withColumnRenamed("outcome", "reason")
        .groupBy("file_id")
        .agg(
            F.when(F.bool_or(is_rejected), "failed")
            .otherwise("written")
            .alias("status"),
            F.count_if(is_data_row).alias("n_rows"),
            F.count_if(is_rejected).alias("n_offending"),
            F.min(
                F.when(is_rejected, F.struct("line_no", "reason", "line_text"))
            ).alias("first_offender"),
        )
    )


def export_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Export the readings that can be labelled and return the quarantined ones with their rejection reasons."""
    return export_and_quarantine(
        *load_inputs(spark, data_dir),
        settings,
        resolve_output_path(spark, target, "checked"),
    )


def export_strict_files(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = ExportSettings(features=TIME_OF_WEEK),
    target: str | None = None,
) -> DataFrame:
    """Export the uploaded files that pass validation and report the status of every file."""
    return export_valid_files(
        load_table(spark, data_dir, "reading_lines"),
        load_table(spark, data_dir, "max_velocities"),
        settings,
        resolve_output_path(spark, target, "strict"),
    )
