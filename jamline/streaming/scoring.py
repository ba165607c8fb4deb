"""Streaming inference of jam probabilities for incoming reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from jamline.models.week_rates import WeeklyJamRateModel
from jamline.operators.examples import load_examples
from jamline.operators.readings import with_time
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.tables import load_table
from jamline.streaming.batches import file_stream_writer
from jamline.streaming.replay import replay_feed, resolve_replay_path

_SCHEMA = (
    "arrival_id bigint, sensor_id string, n_support bigint, jam_probability double"
)


class StreamingScorer:
    """Scores every report that has a valid timestamp and appends the result to ``path/scores``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def writer(self, feed: DataFrame, model: WeeklyJamRateModel) -> DataStreamWriter:
        """Build the stream writer for a feed of reports. The stream never updates the model."""
        scored = model.score(with_time(feed, window=None))
        scores = scored.select(
            "arrival_id", "sensor_id", "n_support", "jam_probability"
        )
        return file_stream_writer(scores, self._path, "scores")

    def read(self) -> DataFrame:
        """Return the scores from all committed batches."""
        return self._spark.read.schema(_SCHEMA).parquet(f"{self._path}/scores")


def stream_jam_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Train a jam model on the archive, save it, and score the feed as a stream with the saved model."""
    path = resolve_replay_path(spark, target, "live-scores")
    WeeklyJamRateModel.train(load_examples(spark, data_dir, settings), f"{path}/model")
    model = WeeklyJamRateModel(spark, f"{path}/model")
    job = StreamingScorer(spark, path)
    replay_feed(
        load_table(spark, data_dir, "reading_feed"),
        lambda feed: job.writer(feed, model),
    )
    return job.read()
