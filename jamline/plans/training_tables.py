"""Jobs that expose the training set in Spark, as a typed table or as feature vectors read back from an export."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.features import CALENDAR_FEATURES, feature_values
from jamline.functions.labels import threshold
from jamline.operators.examples import build_labelled_examples
from jamline.plans.export import export
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.scratch import resolve_output_path, write_table
from jamline.sources.tables import load_inputs
from jamline.sources.training_text import read_vectors


def build_typed_examples(
    readings: DataFrame,
    top_speeds: DataFrame,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return examples with typed columns for timestamp, speed, threshold, label, and calendar and weather features."""
    return build_labelled_examples(readings, top_speeds, settings).select(
        "sensor_id",
        F.col("measured_at").alias("ts"),
        F.col("speed").alias("velocity"),
        threshold(F.col("top_speed"), settings.jam_factor).alias("threshold"),
        "label",
        *feature_values(*CALENDAR_FEATURES, "rainfall", "temperature"),
    )


def summarise_vectors(vectors: DataFrame) -> DataFrame:
    """Return the count, range and mean of each feature per label. Omitted features are loaded and counted as zeros."""
    exploded = vectors.select(
        F.col("label").cast("int"), F.posexplode(vector_to_array(F.col("features")))
    )
    return exploded.groupBy("label", (F.col("pos") + 1).alias("feature_index")).agg(
        F.count("*").alias("n_examples"),
        F.count_if(F.col("col") != 0).alias("n_nonzero"),
        F.min("col").alias("min_value"),
        F.max("col").alias("max_value"),
        F.avg("col").alias("mean_value"),
    )


def labelled_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None
) -> DataFrame:
    """Write the labelled examples to a typed Parquet table and return it."""
    return write_table(
        build_typed_examples(*load_inputs(spark, data_dir), settings),
        resolve_output_path(spark, target, "examples"),
    )


def read_back_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None
) -> DataFrame:
    """Export a training set, read it back as feature vectors as a training job would, and return summary statistics."""
    target = resolve_output_path(spark, target, "training-set")
    export(*load_inputs(spark, data_dir), settings, target)
    return summarise_vectors(read_vectors(spark, target, len(settings.features)))
