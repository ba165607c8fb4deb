"""Shared streaming utilities: checkpointed writers and cross-batch deduplication."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jamline.functions.clock import format_date
from jamline.sources.versioned import VersionedTable

BatchHandler = Callable[[DataFrame, int], None]


def file_stream_writer(
    stream: DataFrame, path: str, folder: str, file_format: str = "parquet"
) -> DataStreamWriter:
    """Build a writer that appends to ``path/folder`` with exactly-once semantics."""
    return stream.writeStream.format(file_format).options(
        path=f"{path}/{folder}", checkpointLocation=_checkpoint_path(path)
    )


def foreach_batch_writer(
    stream: DataFrame, path: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its ID to ``handler``. A restart may replay the last batch."""
    return stream.writeStream.option(
        "checkpointLocation", _checkpoint_path(path)
    ).foreachBatch(handler)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query and block until it has processed all available data and stopped."""
    writer.trigger(availableNow=True).start().awaitTermination()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler that reads its micro-batch more than once so that the batch is cached."""

    def cached_handler(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            handler(batch, batch_id)

    return cached_handler


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the table metadata records a commit for ``batch_id`` or a later batch."""
    return table.notes.get("batch_id", -1) >= batch_id


def _checkpoint_path(path: str) -> str:
    return f"{path}/checkpoint"


class SeenKeysTable:
    """An append-only table of the distinct (``sensor_id``, ``measured_at``) keys in a stream."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "sensor_id string, measured_at timestamp_ntz, batch_id bigint, date string"
        )
        self._table = VersionedTable(spark, path, schema, "date")

    def first_seen_in(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch's keys and return those not seen in any earlier batch.

        Reads only the date partitions that the batch touches. Repeated calls for the same batch are idempotent.
        """
        batch_keys = batch.select(
            "sensor_id", "measured_at", format_date(F.col("measured_at")).alias("date")
        )
        partitions = self._table.partitions_of(batch_keys)
        # Semi-join the stored keys with the batch first so that a small batch can be broadcast.
        seen_keys = (
            self._table.read(partitions)
            .filter(F.col("batch_id") < batch_id)
            .join(batch_keys, batch_keys.columns, "left_semi")
        )
        new_keys = batch_keys.distinct().join(
            seen_keys, batch_keys.columns, "left_anti"
        )
        if not is_batch_committed(self._table, batch_id):
            self._table.append(
                new_keys.withColumn("batch_id", F.lit(batch_id)), batch_id=batch_id
            )
        return new_keys.drop("date")
