"""Streaming validation of CSV uploads that quarantines invalid readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jamline.functions.parsing import is_number, is_time
from jamline.operators.readings import is_network_sensor, is_in_window
from jamline.settings import ARCHIVE_SPAN, TimeWindow
from jamline.sources.tables import READING_SCHEMA, load_table
from jamline.streaming.batches import file_stream_writer
from jamline.streaming.replay import resolve_replay_path, replay_uploads


def verdict(span: TimeWindow = ARCHIVE_SPAN) -> Column:
    """Return a column naming the first validation check that a reading fails, or ``accepted`` if all pass."""
    return (
        F.when(~is_time(F.col("ts")), "bad_ts")
        .when(~is_in_window(F.col("ts"), span), "out_of_span")
        .when(~is_network_sensor(F.col("sensor_id")), "bad_sensor")
        .when(~is_number(F.col("velocity")), "bad_velocity")
        .otherwise("accepted")
    )


class UploadValidator:
    """Routes each uploaded reading to the ``route=accepted`` or ``route=quarantine`` partition of ``path/rows``.

    Both partitions are committed atomically, so an interruption never leaves a file partially ingested.
    """

    def __init__(self, spark: SparkSession, path: str, span: TimeWindow = ARCHIVE_SPAN):
        self._spark = spark
        self._path = path
        self._span = span

    def writer(self, uploads: DataFrame) -> DataStreamWriter:
        """Build the stream writer for uploaded readings."""
        route = F.when(F.col("verdict") == "accepted", "accepted").otherwise(
            "quarantine"
        )
        routed = uploads.withColumn("verdict", verdict(self._span)).withColumn(
            "route", route
        )
        return file_stream_writer(routed, self._path, "rows").partitionBy("route")

    def read(self, route: str | None = None) -> DataFrame:
        """Return the raw readings with their ``verdict``, optionally filtered to one route."""
        df = self._spark.read.schema(
            f"{READING_SCHEMA}, verdict string, route string"
        ).parquet(f"{self._path}/rows")
        return (df if route is None else df.filter(F.col("route") == route)).drop(
            "route"
        )


def stream_csv_validation(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Validate the uploaded CSV files as a stream and route each row to the accepted or quarantine partition."""
    validator = UploadValidator(
        spark, resolve_replay_path(spark, target, "upload-gate")
    )
    replay_uploads(load_table(spark, data_dir, "reading_lines"), validator.writer)
    return validator.read()
