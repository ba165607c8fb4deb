"""Predict jam probability and expected speed at a sensor using only time, location and weather features."""

import json
import sys
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.parsing import is_positive
from jamline.models.effects import (
    SENSOR_EFFECT,
    CONTEXT_EFFECTS,
    EffectModel,
    get_effect_columns,
    fit_effects,
    add_context_features,
)
from jamline.operators.examples import build_labelled_examples
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.filesystem import SharedPath
from jamline.sources.scratch import resolve_output_path
from jamline.sources.tables import load_inputs

SPEED_EFFECTS = (*CONTEXT_EFFECTS, (*SENSOR_EFFECT, "top_speed"))

_SPEED_SHRINKAGE = 5.0


class JamModel(Protocol):
    """A classifier over the columns of :func:`jamline.models.effects.with_situation`."""

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the predicted jam probability."""

    def save(self, path: str) -> None:
        """Save the model to a new directory."""


def train_test_split_by_year(
    readings: DataFrame,
    top_speeds: DataFrame,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> tuple[DataFrame, DataFrame]:
    """Return training and test examples, holding out the last year of the time window as the test set."""
    train_window, test_window = settings.window.split_off_last_year()
    return (
        build_labelled_examples(readings, top_speeds, settings.within(train_window)),
        build_labelled_examples(readings, top_speeds, settings.within(test_window)),
    )


def filter_positive_speeds(examples: DataFrame) -> DataFrame:
    """Keep examples whose speed and top speed are both finite and positive."""
    return examples.filter(
        is_positive(F.col("speed")) & is_positive(F.col("top_speed"))
    )


def train_jam_model(examples: DataFrame) -> EffectModel:
    """Train a jam classifier without using speed or vehicle count as features."""
    return fit_effects(add_context_features(examples), F.col("jam"), CONTEXT_EFFECTS)


def with_jam_probability(examples: DataFrame, model: JamModel) -> DataFrame:
    """Score the examples and add a ``jam_probability`` column."""
    scored = model.with_probability(add_context_features(examples))
    return scored.select(
        *examples.columns, F.col("probability").alias("jam_probability")
    )


def train_speed_model(examples: DataFrame) -> EffectModel:
    """Train a model of the ratio of speed to top speed, so that data is pooled across road types.

    The ratio is fitted as the odds of ``speed / (speed + top_speed)``. This target is bounded between 0 and 1,
    which limits the influence of outliers in either speed or top speed.
    """
    normalized_speed = 1 / (1 + F.col("top_speed") / F.col("speed"))
    return fit_effects(
        add_context_features(filter_positive_speeds(examples)),
        normalized_speed,
        SPEED_EFFECTS,
        _SPEED_SHRINKAGE,
    )


def with_expected_speed(examples: DataFrame, model: EffectModel) -> DataFrame:
    """Score the examples and add a finite, non-negative ``expected_speed`` column."""
    expected_speed = F.least(
        F.exp("log_odds") * F.col("top_speed"), F.lit(sys.float_info.max)
    )
    return model.with_log_odds(add_context_features(examples)).select(
        *examples.columns, expected_speed.alias("expected_speed")
    )


def save_model(
    spark: SparkSession, model: JamModel, features: Sequence[str], path: str
) -> None:
    """Save a model to ``path/model``, and its input columns to ``path/features.json``."""
    model.save(f"{path}/model")
    SharedPath(spark, f"{path}/features.json").publish_text(json.dumps(list(features)))


def predict_jam(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Train a jam classifier on all but the last year, save it, and score every example in the last year."""
    train_df, test_df = train_test_split_by_year(
        *load_inputs(spark, data_dir), settings
    )
    model = train_jam_model(train_df)
    save_model(
        spark,
        model,
        get_effect_columns(CONTEXT_EFFECTS),
        resolve_output_path(spark, target, "jam-model"),
    )
    return with_jam_probability(test_df, model).select(
        "sensor_id", "ts", "label", "jam_probability"
    )


def predict_velocity(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Train a speed model on all but the last year, save it, and predict speeds for the last year."""
    train_df, test_df = train_test_split_by_year(
        *load_inputs(spark, data_dir), settings
    )
    model = train_speed_model(train_df)
    save_model(
        spark,
        model,
        get_effect_columns(SPEED_EFFECTS),
        resolve_output_path(spark, target, "speed-model"),
    )
    return with_expected_speed(filter_positive_speeds(test_df), model).select(
        "sensor_id",
        "ts",
        F.col("speed").alias("velocity"),
        F.col("expected_speed").alias("predicted_velocity"),
    )
