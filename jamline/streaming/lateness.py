"""Late and duplicate report metrics, used to decide when a day is complete enough to export."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jamline.functions.clock import HOUR
from jamline.operators.readings import filter_sensor_series
from jamline.settings import ARCHIVE_SPAN, DEFAULT_SETTINGS, ExportSettings, TimeWindow
from jamline.sources.tables import load_table
from jamline.sources.versioned import VersionedTable
from jamline.streaming.batches import (
    SeenKeysTable,
    foreach_batch_writer,
    is_batch_committed,
    with_cached_batch,
)
from jamline.streaming.replay import replay_feed, resolve_replay_path

_COUNTERS = ("n_reports", "n_moments", "n_late", "n_early")
_SCHEMA = f"reading_date date, {', '.join(f'{name} bigint' for name in _COUNTERS)}, complete_at timestamp_ntz"


class ArrivalMonitor:
    """Counts total, duplicate, late and future-dated reports per measurement date.

    Each micro-batch appends partial counts, which are summed on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window: TimeWindow = ARCHIVE_SPAN,
        late_after: timedelta = HOUR,
    ):
        self._path = path
        self._window = window
        self._late_after = late_after
        self._seen = SeenKeysTable(spark, f"{path}/seen")
        self._days = VersionedTable(spark, f"{path}/days", _SCHEMA)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Build the stream writer for a feed of reports."""
        reports = filter_sensor_series(feed, self._window).select(
            "sensor_id", "measured_at", "arrived_at"
        )
        return foreach_batch_writer(reports, self._path, with_cached_batch(self._apply))

    def read(self) -> DataFrame:
        """Return one row per date. ``complete_at`` is the latest arrival time seen so far for that date."""
        counts = self._days.read().groupBy("reading_date")
        return counts.agg(
            F.sum("n_reports").alias("n_reports"),
            (F.sum("n_reports") - F.sum("n_moments")).alias("n_repeats"),
            F.sum("n_late").alias("n_late"),
            F.sum("n_early").alias("n_early"),
            F.max("complete_at").alias("complete_at"),
        )

    def _apply(self, reports: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self._days, batch_id):
            return
        reading_date = F.to_date("measured_at").alias("reading_date")
        arrived_at = F.col("arrived_at")
        measured_at = F.col("measured_at")
        arrival_stats = reports.groupBy(reading_date).agg(
            F.count("*").alias("n_reports"),
            F.count_if(arrived_at > measured_at + F.lit(self._late_after)).alias(
                "n_late"
            ),
            F.count_if(arrived_at < measured_at).alias("n_early"),
            F.max(arrived_at).alias("complete_at"),
        )
        new_key_counts = (
            self._seen.first_seen_in(reports, batch_id)
            .groupBy(reading_date)
            .agg(F.count("*").alias("n_moments"))
        )
        self._days.append(
            arrival_stats.join(new_key_counts, "reading_date", "left"),
            batch_id=batch_id,
        )


def stream_late_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Stream the feed and monitor late and duplicate reports."""
    monitor = ArrivalMonitor(
        spark, resolve_replay_path(spark, target, "arrivals"), settings.window
    )
    replay_feed(load_table(spark, data_dir, "reading_feed"), monitor.writer)
    return monitor.read()
