"""Feature and model selection. Whole years are held out to avoid leakage between near-identical adjacent readings."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product
from statistics import mean

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamline.functions.features import CALENDAR_FEATURES, feature_values
from jamline.functions.labels import jam_count_aggs, jam_total_aggs
from jamline.models.effects import (
    AREA_EFFECT,
    CONTEXT_EFFECTS,
    TIME_EFFECT,
    WEATHER_EFFECT,
    get_effect_columns,
    fit_effects,
    add_context_features,
)
from jamline.models.prediction import JamModel, save_model
from jamline.operators.examples import load_examples
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.scratch import materialize, resolve_output_path

FEATURE_SETS = (
    ("month",),
    ("hour",),
    ("hour", "weekday"),
    ("sensor_id",),
    ("sensor_id", "hour", "weekday"),
)

_SEARCH_SCHEMA = pa.schema(
    {
        "family": pa.string(),
        "settings": pa.string(),
        "features": pa.string(),
        "validation_auc": pa.float64(),
        "is_best": pa.bool_(),
    }
)


def cross_validate_features(
    examples: DataFrame, feature_sets: Sequence[Sequence[str]] = FEATURE_SETS
) -> DataFrame:
    """Compute the Brier score per feature set and year using leave-one-year-out cross-validation.

    The prediction is the Laplace-smoothed jam rate, (jams + 1) / (examples + 2), over training examples with the
    same feature values. Training counts are the totals minus the held-out year, so one pass covers all sets and years.

    Args:
        feature_sets: Distinct sets of ``sensor_id`` and calendar features.
    """
    feature_names = get_effect_columns(feature_sets)
    calendar_cols = feature_values(
        "year", *(name for name in feature_names if name in CALENDAR_FEATURES)
    )
    base_counts = examples.groupBy(
        *calendar_cols,
        *(name for name in feature_names if name not in CALENDAR_FEATURES),
    ).agg(*jam_count_aggs())
    feature_keys = F.array(*map(_feature_key, feature_sets))
    yearly_counts = (
        base_counts.select("*", F.inline(feature_keys))
        .groupBy("features", "values", "year")
        .agg(*jam_total_aggs())
    )
    all_years = Window.partitionBy("features", "values")
    n = F.col("n_examples")
    n_jams = F.col("n_jams")
    probability = F.col("chance")
    squared_error = n_jams * (1 - probability) ** 2 + (n - n_jams) * probability**2
    return (
        yearly_counts.withColumn(
            "chance",
            (F.sum(n_jams).over(all_years) - n_jams + 1)
            / (F.sum(n).over(all_years) - n + 2),
        )
        .groupBy("features", F.col("year").alias("test_year"))
        .agg(F.sum(n).alias("n_test"), (F.sum(squared_error) / F.sum(n)).alias("brier"))
    )


def _feature_key(features: Sequence[str]) -> Column:
    values = F.array(*(F.col(name).cast("string") for name in features))
    return F.struct(F.lit(";".join(features)).alias("features"), values.alias("values"))


@dataclass(frozen=True)
class TreeModel:
    """Adapts a fitted MLlib pipeline to ``JamModel``. Saved models can be loaded with ``PipelineModel.load``."""

    pipeline: PipelineModel

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the predicted jam probability."""
        return self.pipeline.transform(df).withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.pipeline.save(path)


@dataclass(frozen=True)
class Candidate:
    """A candidate classifier: its metadata and a function that fits it to rows with ``target`` and ``weight``."""

    family: str
    settings: str
    features: Sequence[str]
    fit: Callable[[DataFrame], JamModel]


def default_candidates() -> list[Candidate]:
    """Return candidates from three model families, with and without location features and with varied hyperparameters."""

    def logistic_candidate(effects, shrinkage: int) -> Candidate:
        def fit(train_df: DataFrame) -> JamModel:
            return fit_effects(
                train_df, F.col("target"), effects, shrinkage, F.col("weight")
            )

        return Candidate(
            "logistic", f"shrinkage={shrinkage}", get_effect_columns(effects), fit
        )

    def tree_candidate(
        family: str, classifier_cls: type, features: Sequence[str], **params
    ) -> Candidate:
        def fit(train_df: DataFrame) -> JamModel:
            assembler = VectorAssembler(inputCols=list(features), outputCol="features")
            classifier = classifier_cls(
                labelCol="target", weightCol="weight", seed=0, **params
            )
            return TreeModel(
                _drop_training_summary(
                    Pipeline(stages=[assembler, classifier]).fit(train_df),
                    train_df.sparkSession,
                )
            )

        return Candidate(
            family,
            " ".join(f"{name}={value}" for name, value in params.items()),
            features,
            fit,
        )

    return [
        logistic_candidate((TIME_EFFECT, WEATHER_EFFECT), shrinkage=10),
        logistic_candidate(CONTEXT_EFFECTS, shrinkage=10),
        logistic_candidate(CONTEXT_EFFECTS, shrinkage=100),
        tree_candidate(
            "decision_tree",
            DecisionTreeClassifier,
            TIME_EFFECT + WEATHER_EFFECT,
            maxDepth=5,
        ),
        tree_candidate(
            "decision_tree",
            DecisionTreeClassifier,
            TIME_EFFECT + WEATHER_EFFECT + AREA_EFFECT,
            maxDepth=8,
        ),
        tree_candidate(
            "random_forest",
            RandomForestClassifier,
            TIME_EFFECT + WEATHER_EFFECT,
            numTrees=10,
            maxDepth=5,
        ),
        tree_candidate(
            "random_forest",
            RandomForestClassifier,
            TIME_EFFECT + WEATHER_EFFECT + AREA_EFFECT,
            numTrees=10,
            maxDepth=8,
        ),
    ]


def _drop_training_summary(
    pipeline: PipelineModel, spark: SparkSession
) -> PipelineModel:
    """Drop a random forest's training summary.

    The summary references the SparkSession, which cannot be serialized to tasks once it has observed metrics.
    """
    model = pipeline.stages[-1]
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return pipeline


def search_classifiers(
    examples: DataFrame, model_path: str, n_folds: int = 3, parallelism: int = 8
) -> DataFrame:
    """Cross-validate every candidate by year, then refit the best one on all years and save it.

    Years are assigned to folds round-robin. Returns one row per candidate with its mean ``validation_auc`` and
    ``is_best``. With fewer than two years or only one class, the result is empty and no model is saved.
    """
    spark = examples.sparkSession
    weighted_df = materialize(
        add_context_features(examples)
        .groupBy(
            *get_effect_columns(CONTEXT_EFFECTS),
            *feature_values("year"),
            F.col("jam").cast("double").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    years, classes = weighted_df.agg(
        F.collect_set("year"), F.collect_set("target")
    ).first()
    if len(years) < 2 or len(classes) < 2:
        return spark.createDataFrame(_SEARCH_SCHEMA.empty_table())
    n_folds = min(n_folds, len(years))
    fold = (F.array_position(F.lit(sorted(years)), F.col("year")) % n_folds).cast("int")
    weighted_df = weighted_df.withMetadata(
        "target", {"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    candidates = default_candidates()

    def evaluate_fold(trial: tuple[Candidate, int]) -> float:
        candidate, validation_fold = trial
        scored = candidate.fit(
            weighted_df.filter(fold != validation_fold)
        ).with_probability(weighted_df.filter(fold == validation_fold))
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="target", weightCol="weight"
        )
        return evaluator.evaluate(scored)

    with ThreadPoolExecutor(parallelism) as pool:
        fold_scores = list(pool.map(evaluate_fold, product(candidates, range(n_folds))))
    mean_scores = [
        mean(fold_scores[start : start + n_folds])
        for start in range(0, len(fold_scores), n_folds)
    ]
    best = candidates[mean_scores.index(max(mean_scores))]
    save_model(spark, best.fit(weighted_df), best.features, model_path)
    report = [
        dict(
            zip(
                _SEARCH_SCHEMA.names,
                (
                    candidate.family,
                    candidate.settings,
                    ";".join(candidate.features),
                    score,
                    candidate is best,
                ),
            )
        )
        for candidate, score in zip(candidates, mean_scores)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(report, _SEARCH_SCHEMA))


def compare_feature_sets(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-validate the feature sets by year to help choose which one to export."""
    return cross_validate_features(load_examples(spark, data_dir, settings))


def tune_jam_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Cross-validate model families, hyperparameters and feature sets by year, and save the best classifier."""
    return search_classifiers(
        load_examples(spark, data_dir, settings),
        resolve_output_path(spark, target, "best-jam-model"),
    )
