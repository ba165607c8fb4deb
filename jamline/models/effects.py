"""Additive logistic models over categorical features and their interactions, such as sensor by weekend by hour.

An *effect* is a tuple of columns; each combination of their values is a *term* with its own weight. Weights are
regularised towards zero, so predictions for a sensor with little data stay close to those for its area, and a term
unseen in training has zero weight. The log-odds of a row's outcome is the sum of its term weights.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.clock import is_weekend
from jamline.functions.geo import grid_cell
from jamline.functions.parsing import parse_number
from jamline.functions.weather import is_below_freezing, is_wet
from jamline.models.convergence import NotConvergedError
from jamline.sources.filesystem import SharedPath
from jamline.sources.scratch import materialize, write_table

Effect = tuple[str, ...]

TIME_EFFECT: Effect = ("weekend", "hour")
WEATHER_EFFECT: Effect = ("wet", "frost")
AREA_EFFECT: Effect = ("lat_cell", "lon_cell")
SENSOR_EFFECT: Effect = ("sensor_id",)
CONTEXT_EFFECTS = (
    TIME_EFFECT,
    WEATHER_EFFECT,
    AREA_EFFECT,
    SENSOR_EFFECT,
    AREA_EFFECT + TIME_EFFECT,
    SENSOR_EFFECT + TIME_EFFECT,
)

_INTERCEPT: Effect = ()
_AREA_CELLS_PER_DEGREE = 50
_WEIGHT_SCHEMA = "term string, weight double"
_MAX_TERMS = 2**31 - 1
_CELLS_PER_TASK = 500_000

# Training stops when the relative improvement in the objective over twenty iterations falls below this.
_TOLERANCE = 1e-5
_MAX_ITERATIONS = 2000


@dataclass(frozen=True)
class EffectModel:
    """Effects and a table of the ``weight`` per ``term``. Its size scales with the sensor network, not the readings."""

    effects: tuple[Effect, ...]
    weights: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        effects = json.loads(SharedPath(spark, f"{path}/effects.json").read_text())
        return cls(
            tuple(map(tuple, effects)),
            spark.read.schema(_WEIGHT_SCHEMA).parquet(f"{path}/weights"),
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        write_table(self.weights, f"{path}/weights")
        SharedPath(self.weights.sparkSession, f"{path}/effects.json").publish_text(
            json.dumps(self.effects)
        )

    def with_log_odds(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds`` in a single pass over the input, with one lookup join per effect."""
        scored = df.withColumn("log_odds", F.lit(0.0))
        weight_lookup = self.weights.select(F.struct("term", "weight").alias("known"))
        updated_log_odds = F.col("log_odds") + F.coalesce("known.weight", F.lit(0.0))
        for term_key in _term_keys(self.effects):
            joined = scored.join(weight_lookup, term_key == F.col("known.term"), "left")
            scored = joined.withColumn("log_odds", updated_log_odds).drop("known")
        return scored

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` of the outcome."""
        return self.with_log_odds(df).withColumn(
            "probability", 1 / (1 + F.exp(-F.col("log_odds")))
        )


def add_context_features(examples: DataFrame) -> DataFrame:
    """Add time, weather and area features, which need no traffic measurements. Invalid coordinates default to 0."""
    measured_at = F.col("measured_at")
    return examples.withColumns(
        {
            "weekend": is_weekend(measured_at),
            "hour": F.hour(measured_at),
            "wet": is_wet(),
            "frost": is_below_freezing(),
            "lat_cell": _area_cell(F.col("latitude"), 90),
            "lon_cell": _area_cell(F.col("longitude"), 180),
        }
    )


def get_effect_columns(effects: Sequence[Effect]) -> list[str]:
    """Return the distinct columns used by the effects."""
    return list(dict.fromkeys(column for effect in effects for column in effect))


def fit_effects(
    df: DataFrame,
    outcome: Column,
    effects: Sequence[Effect],
    shrinkage: float = 30.0,
    weight: Column | None = None,
) -> EffectModel:
    """Fit a logistic model to a binary outcome or a proportion between 0 and 1. ``weight`` is the sample weight.

    Each term gets ``2 * shrinkage`` pseudo-observations per class in which it is the only active feature. Near zero
    this acts as an L2 penalty of that strength. Unlike MLlib's built-in penalty it is scaled along with the term,
    which keeps the problem well conditioned. The intercept gets one pseudo-observation per class, so a solution
    exists for any input.

    Raises ``NotConvergedError`` if the optimiser does not converge.
    """
    sample_weight = F.lit(1.0) if weight is None else weight
    label = outcome.cast("double")
    class_counts = df.groupBy(*get_effect_columns(effects)).agg(
        F.array(F.sum(sample_weight * (1 - label)), F.sum(sample_weight * label)).alias(
            "n"
        )
    )
    intercept_key, *effect_keys = _term_keys(effects)
    class_counts = materialize(
        class_counts.select(F.array(*effect_keys).alias("terms"), "n")
    )
    vocabulary = class_counts.select(F.explode("terms").alias("term")).distinct()
    intercept_pseudo_counts = df.sparkSession.range(0, 1, 1, 1).select(
        F.array(intercept_key), F.lit([1.0, 1.0])
    )
    pseudo_counts = vocabulary.select(
        F.array("term").alias("terms"), F.lit([2.0 * shrinkage] * 2)
    ).union(intercept_pseudo_counts)
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=_MAX_TERMS
    ).fit(pseudo_counts)
    train_df = vectorizer.transform(
        class_counts.withColumn("terms", F.array_append("terms", intercept_key)).union(
            pseudo_counts
        )
    )
    # Truncate the lineage so the vocabulary is not serialised with the tasks of every iteration.
    train_df = materialize(train_df.select("features", "n"))
    train_df = train_df.coalesce(train_df.count() // _CELLS_PER_TASK + 1)
    estimator = LogisticRegression(
        weightCol="count", fitIntercept=False, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS
    )
    model = estimator.fit(
        train_df.select("features", F.posexplode("n").alias("label", "count")).filter(
            "count > 0"
        )
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise NotConvergedError(
            f"the effects were still moving after {_MAX_ITERATIONS} iterations"
        )
    weights = pa.table(
        {"term": vectorizer.vocabulary, "weight": model.coefficients.toArray()}
    )
    return EffectModel(
        tuple(effects),
        materialize(df.sparkSession.createDataFrame(weights, _WEIGHT_SCHEMA)),
    )


def _term_keys(effects: Sequence[Effect]) -> list[Column]:
    """Build a newline-delimited string key for the intercept and each effect. Assumes no value contains a newline."""

    def encode_column(name: str) -> Column:
        return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))

    indexed_effects = enumerate((_INTERCEPT, *effects))
    return [
        F.concat_ws("\n", F.lit(str(index)), *map(encode_column, effect))
        for index, effect in indexed_effects
    ]


def _area_cell(raw_coordinate: Column, max_degrees: int) -> Column:
    degrees = parse_number(raw_coordinate)
    return grid_cell(
        F.when(degrees.between(-max_degrees, max_degrees), degrees).otherwise(0.0),
        _AREA_CELLS_PER_DEGREE,
    )
