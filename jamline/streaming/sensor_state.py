"""A continuously updated table of the latest reading per sensor."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jamline.functions.labels import is_jam, label
from jamline.functions.parsing import is_finite
from jamline.operators.latest import latest_per_key
from jamline.operators.readings import filter_sensor_series, with_speed
from jamline.operators.revisions import max_top_speed_per_sensor
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.tables import load_table
from jamline.sources.versioned import VersionedTable
from jamline.streaming.batches import foreach_batch_writer
from jamline.streaming.replay import replay_feed, resolve_replay_path

_SCHEMA = (
    "sensor_id string, arrival_id bigint, ts timestamp_ntz, velocity double, max_velocity double, label int, "
    "n_reports bigint"
)


class SensorState:
    """Maintains each sensor's latest finite measurement and its label. A late report never overwrites a newer one.

    The state is only one row per sensor, so a streaming aggregation keeps it in Spark's state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: ExportSettings = DEFAULT_SETTINGS,
    ):
        self._path = path
        self._settings = settings
        self._sensors = VersionedTable(spark, f"{path}/sensors", _SCHEMA)

    def writer(self, feed: DataFrame, top_speeds: DataFrame) -> DataStreamWriter:
        """Build the stream writer for a feed of reports."""
        reports = with_speed(filter_sensor_series(feed, self._settings.window)).filter(
            is_finite(F.col("speed"))
        )
        latest = F.max(F.struct("measured_at", "arrived_at", "arrival_id", "speed"))
        sensors = reports.groupBy("sensor_id").agg(
            latest["arrival_id"].alias("arrival_id"),
            latest["measured_at"].alias("ts"),
            latest["speed"].alias("velocity"),
            F.count("*").alias("n_reports"),
        )
        return foreach_batch_writer(
            sensors, self._path, partial(self._apply, top_speeds)
        ).outputMode("update")

    def read(self) -> DataFrame:
        """Return one row per sensor. ``max_velocity`` and ``label`` are null if it has no finite top speed."""
        return self._sensors.read()

    def _apply(self, top_speeds: DataFrame, updates: DataFrame, batch_id: int) -> None:
        # n_reports only increases, so it acts as a row version and makes the upsert idempotent on batch replay.
        existing = self._sensors.read().select(*updates.columns)
        current = latest_per_key(
            updates.unionByName(existing), ["sensor_id"], ["n_reports"]
        )
        top_speed = F.col("top_speed")
        jam = is_jam(F.col("velocity"), top_speed, self._settings.jam_factor)
        labelled = current.join(
            max_top_speed_per_sensor(top_speeds), "sensor_id", "left"
        ).withColumns(
            {
                "max_velocity": top_speed,
                "label": F.when(top_speed.isNotNull(), label(jam)),
            }
        )
        self._sensors.replace(labelled, batch_id=batch_id)


def stream_sensor_state(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Stream the feed and maintain each sensor's latest reading and jam label."""
    job = SensorState(
        spark, resolve_replay_path(spark, target, "sensor-state"), settings
    )
    top_speeds = load_table(spark, data_dir, "max_velocities")
    replay_feed(
        load_table(spark, data_dir, "reading_feed"),
        lambda feed: job.writer(feed, top_speeds),
    )
    return job.read()
