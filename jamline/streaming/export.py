"""Incremental export of the training set from a stream of reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from jamline.operators.examples import build_training_lines
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.tables import load_table
from jamline.sources.training_text import read_lines
from jamline.streaming.batches import file_stream_writer
from jamline.streaming.replay import replay_feed, resolve_replay_path


class StreamingExport:
    """Labels each report with the same expressions as the batch export and appends its lines to ``path/lines``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: ExportSettings = DEFAULT_SETTINGS,
    ):
        self._spark = spark
        self._path = path
        self._settings = settings

    def writer(self, feed: DataFrame, top_speeds: DataFrame) -> DataStreamWriter:
        """Build the stream writer for a feed of reports."""
        return file_stream_writer(
            build_training_lines(feed, top_speeds, self._settings),
            self._path,
            "lines",
            "text",
        )

    def read(self) -> DataFrame:
        """Return the training lines from all committed batches."""
        return read_lines(self._spark, f"{self._path}/lines")


def stream_export(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Stream the feed, label it and append it to a training set, exactly once across restarts."""
    job = StreamingExport(
        spark, resolve_replay_path(spark, target, "live-export"), settings
    )
    top_speeds = load_table(spark, data_dir, "max_velocities")
    replay_feed(
        load_table(spark, data_dir, "reading_feed"),
        lambda feed: job.writer(feed, top_speeds),
    )
    return job.read()
