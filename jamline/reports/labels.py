"""Label statistics for choosing a jam factor and features before exporting a training set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.features import FEATURES, feature_value, feature_values
from jamline.functions.labels import is_jam, jam_count_aggs, jam_total_aggs
from jamline.functions.moments import correlation
from jamline.operators.examples import load_examples
from jamline.operators.rollups import (
    explode_with_position,
    calendar_rollup,
    map_positions_to_names,
)
from jamline.settings import DEFAULT_SETTINGS, ExportSettings


def sweep_jam_factors(
    examples: DataFrame, percents: Sequence[int] = range(5, 101, 5)
) -> DataFrame:
    """Return the class balance and the number of sensors with a jam for each jam factor, given in percent.

    Each factor is a conditional count in one aggregation, so the examples are scanned once with no row fan-out.
    """
    jam_counts = [
        F.count_if(is_jam(F.col("speed"), F.col("top_speed"), percent / 100))
        for percent in percents
    ]
    factor_stats = (
        examples.groupBy("sensor_id")
        .agg(F.count("*").alias("n_examples"), F.array(*jam_counts).alias("jams"))
        .select("n_examples", explode_with_position("jams", "n_jams"))
        .groupBy("pos")
        .agg(*jam_total_aggs(), F.count_if(F.col("n_jams") > 0).alias("n_sensors"))
    )
    return map_positions_to_names(
        factor_stats, "factor_percent", percents, ["n_examples", "n_jams", "n_sensors"]
    )


def compute_class_balance(examples: DataFrame) -> DataFrame:
    """Count examples, jams, zero speeds and distinct sensors by month, by year and overall."""
    monthly_counts = examples.groupBy(
        *feature_values("year", "month"), "sensor_id"
    ).agg(*jam_count_aggs(), F.count_if(F.col("speed") == 0).alias("n_zero"))
    return calendar_rollup(
        monthly_counts,
        *jam_total_aggs(),
        F.sum("n_zero").alias("n_zero"),
        F.count_distinct("sensor_id").alias("n_sensors")
    )


def correlate_with_label(
    examples: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the Pearson correlation of each feature's finite values with the label, or null if either is constant."""
    feature_array = F.array(*(feature_value(name).cast("double") for name in features))
    correlations = (
        examples.withColumn("values", feature_array)
        .select("label", explode_with_position("values", "value"))
        .groupBy("pos")
        .agg(
            F.count("value").alias("n_examples"),
            correlation(F.col("value"), F.col("label")).alias("correlation"),
        )
    )
    return map_positions_to_names(correlations, "feature", features, ["n_examples"])


def jam_factor_sweep(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the class balance across twenty jam factors."""
    return sweep_jam_factors(load_examples(spark, data_dir, settings))


def label_balance_rollup(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the size and class balance of the training set by month, by year and overall."""
    return compute_class_balance(load_examples(spark, data_dir, settings))


def feature_label_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = ExportSettings(features=FEATURES)
) -> DataFrame:
    """Correlate each feature (all sixteen by default) with the label, which also exposes target leakage."""
    return correlate_with_label(
        load_examples(spark, data_dir, settings), settings.features
    )
