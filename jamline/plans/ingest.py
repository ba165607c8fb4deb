"""Incrementally ingest uploaded CSV files into a typed table, so downstream jobs need not parse text again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.clock import wall_time
from jamline.functions.parsing import parse_finite, parse_time
from jamline.operators.examples import label_measurements, training_line_column
from jamline.settings import ExportSettings
from jamline.sources.csv_files import restore_files, watch_readings
from jamline.sources.filesystem import SharedPath
from jamline.sources.scratch import resolve_output_path
from jamline.sources.tables import (
    MEASUREMENTS,
    READING_FIELDS,
    READING_SCHEMA,
    load_table,
)
from jamline.sources.training_text import read_values, write_lines
from jamline.streaming.batches import run_available_now, file_stream_writer

_STORED_SCHEMA = (
    f"sensor_id string, ts timestamp_ntz, {', '.join(f'{name} double' for name in MEASUREMENTS)}, "
    f"rejected struct<{READING_SCHEMA}, reason string>, route string, year int"
)

_THREE_YEAR_SETTINGS = ExportSettings.parse(
    "0.5",
    "temperature;rainfall;velocity;weekday;timestamp",
    "2010-07-01T00:00:00",
    "2013-06-30T23:59:59",
)


class TypedReadingsTable:
    """Readings with typed timestamps and measurements, partitioned by year, plus a quarantine for invalid rows.

    Both are partitions of one Parquet table, ``route=accepted`` and ``route=quarantine``, so a load reads each file
    once and commits both atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def load(self, upload_dir: str) -> None:
        """Load the files in ``upload_dir`` that have not been ingested yet. Always pass the same directory."""
        routed = _parse_and_route(watch_readings(self._spark, upload_dir))
        run_available_now(
            file_stream_writer(routed, self._path, "rows").partitionBy("route", "year")
        )

    def accepted(self) -> DataFrame:
        """Return readings with a sensor id and valid timestamp, plus ``year``. Measurements are null unless finite."""
        return self._part("accepted").select(*READING_FIELDS, "year")

    def quarantined(self) -> DataFrame:
        """Return the raw rejected readings, with a ``reason`` of ``bad_ts`` or ``no_sensor``."""
        return self._part("quarantine").select("rejected.*")

    def examples(self, top_speeds: DataFrame, settings: ExportSettings) -> DataFrame:
        """Build labelled examples from readings that have a velocity, pruning year partitions outside the window."""
        window = settings.window
        year_filter = F.col("year").between(window.start.year, window.end.year)
        in_window = self.accepted().filter(
            year_filter
            & F.col("ts").between(wall_time(window.start), wall_time(window.end))
        )
        measurements = in_window.filter(F.col("velocity").isNotNull()).select(
            *(F.col(name).cast("string") for name in READING_FIELDS),
            F.col("ts").alias("measured_at"),
            F.col("velocity").alias("speed"),
        )
        return label_measurements(measurements, top_speeds, settings)

    def export(
        self, top_speeds: DataFrame, settings: ExportSettings, target: str
    ) -> None:
        """Write :meth:`examples` to a new text directory. Values are preserved, but not their original formatting."""
        write_lines(
            self.examples(top_speeds, settings).select(training_line_column(settings)),
            target,
        )

    def _part(self, route: str) -> DataFrame:
        return (
            self._spark.read.schema(_STORED_SCHEMA)
            .parquet(f"{self._path}/rows")
            .filter(F.col("route") == route)
        )


def _parse_and_route(readings: DataFrame) -> DataFrame:
    measured_at = F.col("measured_at")
    reason = (
        F.when(measured_at.isNull(), "bad_ts")
        .when(F.col("sensor_id").isNull(), "no_sensor")
        .alias("reason")
    )
    return readings.withColumn("measured_at", parse_time(F.col("ts"))).select(
        "sensor_id",
        measured_at.alias("ts"),
        *(parse_finite(F.col(name)).alias(name) for name in MEASUREMENTS),
        F.when(reason.isNotNull(), F.struct(*READING_FIELDS, reason)).alias("rejected"),
        F.when(reason.isNull(), "accepted").otherwise("quarantine").alias("route"),
        F.coalesce(F.year(measured_at), F.lit(0)).alias("year"),
    )


def ingest_readings_table(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Ingest any new uploaded files into a typed table and return the accepted readings."""
    target = resolve_output_path(spark, target, "typed-readings")
    table = TypedReadingsTable(spark, target)
    table.load(
        restore_files(load_table(spark, data_dir, "reading_lines"), f"{target}/uploads")
    )
    return table.accepted().drop("year")


def export_from_typed_table(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = _THREE_YEAR_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Ingest the uploads into ``target/table``, export a time window to ``target/lines``, and return its values."""
    target = resolve_output_path(spark, target, "typed-export")
    SharedPath(spark, f"{target}/lines").require_new()
    ingest_readings_table(spark, data_dir, target=f"{target}/table")
    top_speeds = load_table(spark, data_dir, "max_velocities")
    TypedReadingsTable(spark, f"{target}/table").export(
        top_speeds, settings, f"{target}/lines"
    )
    return read_values(spark, f"{target}/lines", settings.features).withColumnRenamed(
        "timestamp", "epoch_millis"
    )
