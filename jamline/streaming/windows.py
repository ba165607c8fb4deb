"""Per-sensor jam rate over one-hour sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jamline.functions.clock import (
    QUARTER_HOUR,
    time_slot_index,
    slot_start,
    year_month,
)
from jamline.functions.labels import jam_count_aggs, jam_total_aggs
from jamline.operators.examples import build_labelled_examples
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.tables import load_table
from jamline.sources.versioned import VersionedTable
from jamline.streaming.batches import foreach_batch_writer, is_batch_committed
from jamline.streaming.replay import replay_feed, resolve_replay_path

_SCHEMA = "sensor_id string, quarter_start timestamp_ntz, n_examples bigint, n_jams bigint, year_month string"


class JamWindows:
    """Counts examples and jams per sensor in one-hour windows that slide every 15 minutes.

    Each micro-batch appends partial counts per 15-minute slot without reading stored rows. On read, each slot is
    summed into its four overlapping windows, so a late report updates its windows no matter when it arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: ExportSettings = DEFAULT_SETTINGS,
    ):
        self._path = path
        self._settings = settings
        self._windows = VersionedTable(spark, f"{path}/windows", _SCHEMA, "year_month")

    def writer(self, feed: DataFrame, top_speeds: DataFrame) -> DataStreamWriter:
        """Build the stream writer for a feed of reports."""
        examples = build_labelled_examples(feed, top_speeds, self._settings).select(
            "sensor_id", "measured_at", "jam"
        )
        return foreach_batch_writer(examples, self._path, self._apply)

    def read(self) -> DataFrame:
        """Return one row per sensor and non-empty window."""
        window_start = F.window("quarter_start", "1 hour", "15 minutes")["start"]
        counts = self._windows.read().withColumn("window_start", window_start)
        return counts.groupBy("sensor_id", "window_start").agg(*jam_total_aggs())

    def _apply(self, examples: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self._windows, batch_id):
            return
        quarter_start = slot_start(
            time_slot_index(F.col("measured_at"), QUARTER_HOUR), QUARTER_HOUR
        )
        counts = examples.groupBy(
            "sensor_id", quarter_start.alias("quarter_start")
        ).agg(*jam_count_aggs())
        self._windows.append(
            counts.withColumn("year_month", year_month(F.col("quarter_start"))),
            batch_id=batch_id,
        )


def stream_jam_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Stream the feed and track each sensor's jam rate over one-hour windows that slide every 15 minutes."""
    job = JamWindows(spark, resolve_replay_path(spark, target, "jam-windows"), settings)
    top_speeds = load_table(spark, data_dir, "max_velocities")
    replay_feed(
        load_table(spark, data_dir, "reading_feed"),
        lambda feed: job.writer(feed, top_speeds),
    )
    return job.read()
