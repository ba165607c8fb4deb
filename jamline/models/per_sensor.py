"""Fit a separate logistic regression for each sensor, since peak times differ between sites.

The seven binary features have only 32 valid combinations. Spark counts examples and jams per sensor and
combination, and each model is fitted exactly from those sufficient statistics, regardless of the number of readings.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.clock import is_weekend, period
from jamline.functions.labels import jam_count_aggs, jam_total_aggs
from jamline.functions.weather import is_below_freezing, is_wet
from jamline.models.convergence import NotConvergedError
from jamline.operators.examples import load_examples
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.scratch import resolve_output_path, write_table

TERMS = ("morning", "afternoon", "evening", "night", "weekend", "wet", "frost")

# One row per feature combination: the seven features and a 1 for the intercept, which is not regularised.
_DESIGN_MATRIX = np.array(
    [
        [*np.eye(4)[code % 4], code >> 2 & 1, code >> 3 & 1, code >> 4, 1]
        for code in range(32)
    ]
)
_L2_PENALTY = np.array([0.01] * len(TERMS) + [0.0])
_MAX_STEPS = 100


def train_per_sensor(examples: DataFrame, min_examples: int = 50) -> DataFrame:
    """Fit ``weights``, in :data:`TERMS` order, and an ``intercept`` for each sensor with examples of both classes.

    The objective is the mean logistic loss plus 0.005 times the sum of squared weights. The positive class is
    free-flowing traffic.
    """
    measured_at = F.col("measured_at")
    feature_code = (
        period(measured_at)
        - 1
        + 4 * is_weekend(measured_at).cast("int")
        + 8 * is_wet().cast("int")
        + 16 * is_below_freezing().cast("int")
    )
    counts_entry = F.struct("code", F.struct("n_examples", "n_jams"))
    sensor_stats = (
        examples.groupBy("sensor_id", feature_code.alias("code"))
        .agg(*jam_count_aggs())
        .groupBy("sensor_id")
        .agg(
            *jam_total_aggs(),
            F.map_from_entries(F.collect_list(counts_entry)).alias("counts"),
        )
        .where(
            (F.col("n_examples") >= min_examples)
            & F.col("n_jams").between(1, F.col("n_examples") - 1)
        )
    )
    fit_udf = F.pandas_udf(_fit_batch, "array<double>")
    models = sensor_stats.withColumn(
        "fit",
        fit_udf(
            _counts_by_feature_code("n_examples"), _counts_by_feature_code("n_jams")
        ),
    )
    return models.select(
        "sensor_id",
        "n_examples",
        "n_jams",
        F.slice("fit", 1, len(TERMS)).alias("weights"),
        F.col("fit")[len(TERMS)].alias("intercept"),
    )


def _counts_by_feature_code(count_field: str) -> Column:
    codes = F.sequence(F.lit(0), F.lit(len(_DESIGN_MATRIX) - 1))
    return F.transform(
        codes, lambda code: F.coalesce(F.col("counts")[code][count_field], F.lit(0))
    )


def _fit_batch(examples: pd.Series, jams: pd.Series) -> pd.Series:
    """Run Newton's method with step halving, vectorised over all sensors in the batch."""
    example_counts = np.stack(examples)
    jam_counts = np.stack(jams)
    totals = example_counts.sum(axis=1, keepdims=True)
    example_fraction = example_counts / totals
    free_fraction = (example_counts - jam_counts) / totals

    def objective(weights: np.ndarray) -> np.ndarray:
        logits = weights @ _DESIGN_MATRIX.T
        return (
            example_fraction * np.logaddexp(0, logits) - free_fraction * logits
        ).sum(axis=1) + weights**2 @ _L2_PENALTY / 2

    weights = np.zeros((len(example_counts), _DESIGN_MATRIX.shape[1]))
    for _ in range(_MAX_STEPS):
        p_free = 1 / (1 + np.exp(-weights @ _DESIGN_MATRIX.T))
        gradient = (
            example_fraction * p_free - free_fraction
        ) @ _DESIGN_MATRIX + _L2_PENALTY * weights
        hessian = np.einsum(
            "sc,ci,cj->sij",
            example_fraction * p_free * (1 - p_free),
            _DESIGN_MATRIX,
            _DESIGN_MATRIX,
        ) + np.diag(_L2_PENALTY)
        step = np.linalg.solve(hessian, gradient[..., None])[..., 0]
        while (
            overshoots := objective(weights - step) > objective(weights) + 1e-14
        ).any():
            step[overshoots] /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            return pd.Series(list(weights))
    raise NotConvergedError(
        f"a sensor's weights were still moving after {_MAX_STEPS} steps"
    )


def fit_sensor_models(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Fit a jam model for every sensor with enough examples and write all models to one table."""
    models = train_per_sensor(load_examples(spark, data_dir, settings))
    return write_table(models, resolve_output_path(spark, target, "sensor-models"))
