"""Linear classifiers on the exported features, whose weights quantify the effects of time and weather.

The positive class is free-flowing traffic (label 1), so a negative weight makes a jam more likely.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.features import feature_values
from jamline.functions.labels import FREE_LABEL, JAM_LABEL
from jamline.models.newton import minimise_hinge, minimise_logistic
from jamline.operators.examples import load_examples
from jamline.plans.export import export
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.scratch import materialize, resolve_output_path, write_table
from jamline.sources.tables import load_inputs
from jamline.sources.training_text import read_vectors

# Features are not standardised. The objective is the mean loss plus _L2_PENALTY / 2 * sum(feature weights ** 2).
_L2_PENALTY = 0.01
_TERM_SCHEMA = pa.schema(
    {"term": pa.string(), "weight": pa.float64(), "n_examples": pa.int64()}
)


def train_logistic(
    df: DataFrame, features: Sequence[str], model_path: str
) -> DataFrame:
    """Fit an L2-regularised logistic regression on ``label`` and the feature columns, which must be finite.

    Saves and returns a table with the ``weight`` of each ``term`` (the features and ``intercept``). The table is
    empty unless both classes are present.
    """
    return _train(df, features, model_path, minimise_logistic, balanced=False)


def train_balanced_svm(
    df: DataFrame, features: Sequence[str], model_path: str
) -> DataFrame:
    """Fit a linear SVM with balanced class weights. Input and output are as in :func:`train_logistic`."""
    return _train(df, features, model_path, minimise_hinge, balanced=True)


def _train(
    df: DataFrame,
    features: Sequence[str],
    model_path: str,
    solver: Callable,
    balanced: bool,
) -> DataFrame:
    example_counts = materialize(df.groupBy("label", *features).count())
    class_sizes = dict(example_counts.groupBy("label").sum("count").collect())
    n_examples = sum(class_sizes.values())
    weights = []
    if len(class_sizes) == 2:
        is_jam = F.col("label") == JAM_LABEL
        class_size = F.when(is_jam, float(class_sizes[JAM_LABEL])).otherwise(
            float(class_sizes[FREE_LABEL])
        )
        sample_weight = F.col("count") / (2 * class_size if balanced else n_examples)
        label_sign = F.when(is_jam, -1.0).otherwise(1.0)
        signed_df = example_counts.select(
            sample_weight, *(label_sign * F.col(name) for name in features), label_sign
        )
        weights = solver(signed_df.toDF("share", *features, "intercept"), _L2_PENALTY)
    return write_table(
        _build_weights_table(df.sparkSession, features, weights, n_examples), model_path
    )


def _build_weights_table(
    spark: SparkSession,
    features: Sequence[str],
    weights: Sequence[float],
    n_examples: int,
) -> DataFrame:
    term_weights = zip([*features, "intercept"], weights)
    records = [
        {"term": term, "weight": weight, "n_examples": n_examples}
        for term, weight in term_weights
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, _TERM_SCHEMA))


def fit_jam_logistic(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Export a training set, read it back, fit a logistic regression on it and return the weights."""
    target = resolve_output_path(spark, target, "logistic")
    export(*load_inputs(spark, data_dir), settings, f"{target}/lines")
    feature_array = vector_to_array(F.col("features"))
    train_df = read_vectors(spark, f"{target}/lines", len(settings.features)).select(
        "label",
        *(
            feature_array[index].alias(name)
            for index, name in enumerate(settings.features)
        ),
    )
    return train_logistic(train_df, settings.features, f"{target}/model")


def fit_jam_svm(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Fit a linear SVM with balanced class weights for jams and free-flowing traffic, and return its coefficients."""
    train_df = (
        load_examples(spark, data_dir, settings)
        .select("label", *feature_values(*settings.features))
        .fillna(0)
    )
    return train_balanced_svm(
        train_df,
        settings.features,
        f"{resolve_output_path(spark, target, 'svm')}/model",
    )
