"""Baseline jam model: the historical jam rate per sensor and hour of the week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.features import feature_values
from jamline.functions.labels import jam_count_aggs, jam_total_aggs
from jamline.sources.scratch import write_table

_SCHEMA = "sensor_id string, weekday int, hour int, n_examples bigint, n_jams bigint"


class WeeklyJamRateModel:
    """A model backed by a saved table of example and jam counts per sensor, weekday and hour."""

    def __init__(self, spark: SparkSession, path: str):
        self._counts = spark.read.schema(_SCHEMA).parquet(path)
        overall_rate = self._counts.agg(*jam_total_aggs()).first().jam_share
        self.base_rate = 0.5 if overall_rate is None else overall_rate

    @staticmethod
    def train(examples: DataFrame, path: str) -> None:
        """Aggregate example and jam counts and save them to a new path."""
        write_table(
            examples.groupBy("sensor_id", *feature_values("weekday", "hour")).agg(
                *jam_count_aggs()
            ),
            path,
        )

    def score(self, readings: DataFrame) -> DataFrame:
        """Add ``jam_probability`` and its training sample size, ``n_support``, to rows with ``measured_at``.

        Rates are smoothed with the network-wide base rate, weighted as one example, so unseen keys get the base rate.
        """
        with_keys = readings.select("*", *feature_values("weekday", "hour"))
        with_counts = with_keys.join(
            self._counts, ["sensor_id", "weekday", "hour"], "left"
        ).fillna(0, ["n_examples", "n_jams"])
        return with_counts.select(
            *readings.columns,
            F.col("n_examples").alias("n_support"),
            ((F.col("n_jams") + self.base_rate) / (F.col("n_examples") + 1)).alias(
                "jam_probability"
            ),
        )
