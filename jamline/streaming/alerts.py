"""Streaming job that raises one alert per sustained jam."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jamline.functions.clock import HALF_HOUR, QUARTER_HOUR, format_date
from jamline.operators.examples import build_labelled_examples
from jamline.operators.runs import to_intervals, merge_intervals
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.tables import load_table
from jamline.sources.versioned import VersionedTable
from jamline.streaming.batches import (
    SeenKeysTable,
    foreach_batch_writer,
    cached,
    is_batch_committed,
    with_cached_batch,
)
from jamline.streaming.replay import replay_feed, resolve_replay_path

_SCHEMA = (
    "sensor_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, n_times bigint, lowest_velocity double, "
    "is_alert boolean, date string"
)
_MAX_GAP = QUARTER_HOUR


class JamAlerts:
    """Merges each sensor's jam readings at most 15 minutes apart into intervals and flags long ones as alerts.

    Short intervals are stored too, since a late report may extend or merge them. Intervals are partitioned by start
    date. For each partition with an interval that crosses midnight, the table metadata records the latest end date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: ExportSettings = DEFAULT_SETTINGS,
        min_duration: timedelta = HALF_HOUR,
    ):
        self._path = path
        self._settings = settings
        self._min_duration = min_duration
        self._seen = SeenKeysTable(spark, f"{path}/seen")
        self._spells = VersionedTable(spark, f"{path}/spells", _SCHEMA, "date")

    def writer(self, feed: DataFrame, top_speeds: DataFrame) -> DataStreamWriter:
        """Build the stream writer for a feed of reports."""
        examples = build_labelled_examples(feed, top_speeds, self._settings)
        jams = examples.filter("jam").select("sensor_id", "measured_at", "speed")
        return foreach_batch_writer(jams, self._path, with_cached_batch(self._apply))

    def read(self) -> DataFrame:
        """Return the current alerts with ``first_ts``, ``last_ts``, distinct timestamp count and minimum speed."""
        return self._spells.read().filter("is_alert").drop("is_alert", "date")

    def _apply(self, jams: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self._spells, batch_id):
            return
        # Any jam reading may lower its interval's minimum speed, but only previously unseen timestamps are counted.
        speeds = to_intervals(jams).withColumn("n_times", F.lit(0))
        new_times = to_intervals(
            self._seen.first_seen_in(jams, batch_id).withColumn(
                "speed", F.lit(None).cast("double")
            )
        )
        partitions = self._affected_days(jams)
        unmerged = self._spells.read(partitions).unionByName(
            speeds.unionByName(new_times), allowMissingColumns=True
        )
        is_alert = F.col("last_ts") >= F.col("first_ts") + F.lit(self._min_duration)
        merged = merge_intervals(unmerged, _MAX_GAP)
        with cached(
            merged.withColumns(
                {"is_alert": is_alert, "date": format_date(F.col("first_ts"))}
            )
        ) as intervals:
            last_days = intervals.groupBy("date").agg(
                format_date(F.max("last_ts")).alias("last_day")
            )
            end_dates = self._spells.notes.get("reach", {}) | dict(
                last_days.filter("last_day > date").collect()
            )
            self._spells.replace(
                self._spells.balanced(intervals),
                partitions,
                batch_id=batch_id,
                reach=end_dates,
            )

    def _affected_days(self, jams: DataFrame) -> set[str]:
        """Return the dates within ``_MAX_GAP`` of the jams, plus earlier dates whose intervals extend into them."""
        boundary_dates = (
            format_date(F.col("measured_at") + F.lit(gap))
            for gap in (-_MAX_GAP, _MAX_GAP)
        )
        nearby_dates = self._spells.partitions_of(
            jams.select(F.explode(F.array(*boundary_dates)).alias("date"))
        )
        end_dates = self._spells.notes.get("reach", {})
        return {
            *nearby_dates,
            *(
                start
                for start, end in end_dates.items()
                if bisect_left(nearby_dates, start) < bisect_right(nearby_dates, end)
            ),
        }


def stream_jam_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Stream the feed and raise one alert for each jam that lasts at least half an hour."""
    job = JamAlerts(spark, resolve_replay_path(spark, target, "jam-alerts"), settings)
    top_speeds = load_table(spark, data_dir, "max_velocities")
    replay_feed(
        load_table(spark, data_dir, "reading_feed"),
        lambda feed: job.writer(feed, top_speeds),
    )
    return job.read()
