"""Build labelled examples and training lines from readings and top speeds.

No join hints are used. Spark broadcasts the top speeds table when its size is below
``spark.sql.autoBroadcastJoinThreshold``, so an export is one pass over the readings without a shuffle. A larger
table uses a sort-merge join, where adaptive query execution splits the skewed partitions of hot sensors.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.labels import is_jam, label
from jamline.functions.lines import LAYOUTS
from jamline.functions.parsing import (
    prevent_inlining,
    is_number,
    parse_number,
    parse_time,
)
from jamline.operators.readings import is_in_window, with_speed, with_time
from jamline.settings import DEFAULT_SETTINGS, ExportSettings, TimeWindow
from jamline.sources.tables import load_inputs

# Possible outcomes for a reading: rejected (reasons are checked in this order), outside the window, or labelled.
REJECTION_REASONS = ("bad_ts", "bad_velocity", "no_maximum", "bad_maximum")
OUTSIDE_WINDOW = "outside"
LABELLED = "labelled"


def join_top_speeds(
    readings: DataFrame, top_speeds: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each reading to all top speed rows with exactly the same sensor id. ``0413`` does not match ``413``."""
    return readings.join(top_speeds, F.col("sensor_id") == F.col("sensor_id_mv"), how)


def build_labelled_examples(
    readings: DataFrame,
    top_speeds: DataFrame,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build one example per reading in the window and numeric top speed of its sensor. Supports streaming input.

    Preserves all input columns and adds ``measured_at``, ``speed``, ``top_speed``, ``jam`` and ``label``.
    Readings that cannot be labelled are dropped, or fail the job in strict mode.
    """
    if settings.strict:
        return _with_label(
            _join_top_speeds_strict(readings, top_speeds, settings.window), settings
        )
    return label_measurements(
        with_speed(with_time(readings, settings.window)), top_speeds, settings
    )


def label_measurements(
    measurements: DataFrame,
    top_speeds: DataFrame,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join rows that already have ``measured_at`` and ``speed`` to their numeric top speeds, and label them."""
    raw_top_speed = F.col("max_velocity")
    valid_top_speeds = top_speeds.filter(is_number(raw_top_speed)).withColumn(
        "top_speed", parse_number(raw_top_speed)
    )
    return _with_label(
        join_top_speeds(measurements, valid_top_speeds, "inner"), settings
    )


def load_examples(
    spark: SparkSession, data_dir: str, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the input tables from ``data_dir`` and build labelled examples."""
    return build_labelled_examples(*load_inputs(spark, data_dir), settings)


def training_line_column(settings: ExportSettings) -> Column:
    """Return the ``line`` column, which formats an example in the configured layout."""
    return LAYOUTS[settings.layout](
        F.col("label"), settings.features, settings.zone
    ).alias("line")


def build_training_lines(
    readings: DataFrame,
    top_speeds: DataFrame,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the training set, with one ``line`` per example."""
    return build_labelled_examples(readings, top_speeds, settings).select(
        training_line_column(settings)
    )


def with_outcome(
    readings: DataFrame, top_speeds: DataFrame, settings: ExportSettings
) -> DataFrame:
    """Validate each reading and add its ``outcome``, returning exactly one row per reading.

    Also adds ``measured_at``, ``speed`` and the sensor's numeric ``top_speeds``. A sensor needs at least one
    numeric top speed; in strict mode, all of its top speeds must be numeric.
    """
    raw_top_speed = F.col("max_velocity")
    has_valid_top_speed = (F.bool_and if settings.strict else F.bool_or)(
        is_number(raw_top_speed)
    ).alias("usable")
    top_speeds_by_sensor = top_speeds.groupBy("sensor_id_mv").agg(
        has_valid_top_speed,
        F.collect_list(parse_number(raw_top_speed)).alias("top_speeds"),
    )
    timestamp = parse_time(F.col("ts"))
    speed = parse_number(F.col("velocity"))
    parsed = readings.withColumn("measured_at", prevent_inlining(timestamp)).withColumn(
        "speed", prevent_inlining(speed)
    )
    outcome = _outcome_column(
        F.col("measured_at"), F.col("speed"), F.col("usable"), settings.window
    )
    return join_top_speeds(parsed, top_speeds_by_sensor).select(
        *parsed.columns, "top_speeds", outcome.alias("outcome")
    )


def label_outcomes(outcomes: DataFrame, settings: ExportSettings) -> DataFrame:
    """Explode the ``LABELLED`` rows from :func:`with_outcome` into one example per top speed.

    Rows with any other outcome are kept once, and their label should be ignored.
    """
    top_speed = F.explode_outer(
        F.when(F.col("outcome") == LABELLED, F.col("top_speeds"))
    )
    return _with_label(outcomes.withColumn("top_speed", top_speed), settings)


def _with_label(df: DataFrame, settings: ExportSettings) -> DataFrame:
    jam = is_jam(F.col("speed"), F.col("top_speed"), settings.jam_factor)
    return df.withColumns({"jam": jam, "label": label(jam)})


def _outcome_column(
    timestamp: Column, speed: Column, has_valid_top_speed: Column, window: TimeWindow
) -> Column:
    return (
        F.when(timestamp.isNull(), "bad_ts")
        .when(~is_in_window(F.col("ts"), window), OUTSIDE_WINDOW)
        .when(speed.isNull(), "bad_velocity")
        .when(F.col("sensor_id_mv").isNull(), "no_maximum")
        .when(~has_valid_top_speed, "bad_maximum")
        .otherwise(LABELLED)
    )


def _join_top_speeds_strict(
    readings: DataFrame, top_speeds: DataFrame, window: TimeWindow
) -> DataFrame:
    parsed_cols = {
        "measured_at": parse_time(F.col("ts")),
        "speed": parse_number(F.col("velocity")),
        "top_speed": parse_number(F.col("max_velocity")),
    }
    outcome = _outcome_column(
        parsed_cols["measured_at"],
        parsed_cols["speed"],
        parsed_cols["top_speed"].isNotNull(),
        window,
    )
    error_message = F.format_string(
        "%s: cannot label the reading of sensor %s at %s", outcome, "sensor_id", "ts"
    )
    # Validate and filter in one predicate; a separate filter could run first and drop invalid rows before they raise.
    predicate = F.when(
        outcome.isin(LABELLED, OUTSIDE_WINDOW), is_in_window(F.col("ts"), window)
    ).otherwise(F.raise_error(error_message))
    return (
        join_top_speeds(readings, top_speeds).filter(predicate).withColumns(parsed_cols)
    )
