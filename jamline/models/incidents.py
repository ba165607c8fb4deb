"""Detect likely accidents or roadworks: slowdowns not explained by a sensor's usual pattern or the weather."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.clock import QUARTER_HOUR
from jamline.models.effects import EffectModel
from jamline.models.prediction import (
    filter_positive_speeds,
    train_speed_model,
    with_expected_speed,
)
from jamline.operators.examples import load_examples
from jamline.operators.runs import to_intervals, merge_intervals
from jamline.settings import DEFAULT_SETTINGS, ExportSettings


def find_incidents(
    examples: DataFrame,
    model: EffectModel,
    min_shortfall: float = 0.5,
    min_duration: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Find intervals in which a sensor's speed is far below the model's prediction, whether or not it is jammed.

    Rush-hour and bad-weather jams have a low expected speed and are not flagged. Intervals with a constant
    speed indicate a stuck detector and are also excluded.

    Args:
        examples: The examples to search.
        model: A model from :func:`jamline.models.prediction.train_speed_model`.
        min_shortfall: The minimum drop below the expected speed, as a fraction, for a reading to be anomalous.
        min_duration: The minimum time between an incident's first and last anomalous reading.

    Returns:
        One row per incident, with its timestamps, its lowest, mean and expected velocity, and the ``shortfall``.
    """
    anomalies = (
        with_expected_speed(filter_positive_speeds(examples), model)
        .filter(F.col("speed") <= F.col("expected_speed") * (1 - min_shortfall))
        .groupBy("sensor_id", "measured_at")
        .agg(
            F.min("speed").alias("speed"),
            F.min("expected_speed").alias("expected_speed"),
        )
        .withColumn("highest", F.col("speed"))
    )
    intervals = merge_intervals(
        to_intervals(anomalies),
        QUARTER_HOUR,
        speed=F.sum,
        expected_speed=F.sum,
        highest=F.max,
    )
    meets_min_duration = F.col("last_ts") >= F.col("first_ts") + F.lit(min_duration)
    return intervals.filter(
        meets_min_duration & (F.col("highest") > F.col("lowest_velocity"))
    ).select(
        "sensor_id",
        "first_ts",
        "last_ts",
        "n_times",
        "lowest_velocity",
        (F.col("speed") / F.col("n_times")).alias("mean_velocity"),
        (F.col("expected_speed") / F.col("n_times")).alias("expected_velocity"),
        (1 - F.col("speed") / F.col("expected_speed")).alias("shortfall"),
    )


def detect_traffic_incidents(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag slowdowns that a sensor's usual pattern and the weather do not explain."""
    examples = load_examples(spark, data_dir, settings)
    return find_incidents(examples, train_speed_model(examples))
