"""Replay stored reports through a streaming job, for backfills or test runs.

Rows are delivered to an input directory in chunks, in arrival order. After each delivery the job starts, processes
the new files and stops, as it would under a scheduler, so every subsequent run resumes from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jamline.sources.csv_files import escape_leading_bom, watch_readings
from jamline.sources.filesystem import SharedPath
from jamline.sources.scratch import resolve_output_path, create_working_folder
from jamline.sources.tables import watch_feed
from jamline.streaming.batches import run_available_now

StreamingJob = Callable[[DataFrame], DataStreamWriter]


def resolve_replay_path(spark: SparkSession, target: str | None, name: str) -> str:
    """Return the output path for a replay. It must be new, as a second replay would deliver every row again."""
    path = resolve_output_path(spark, target, name)
    SharedPath(spark, path).require_new()
    return path


def replay_feed(feed: DataFrame, job: StreamingJob, n_deliveries: int = 3) -> None:
    """Run a streaming job over a stored feed."""
    deliveries = feed.select(
        "*", _delivery_number_column(feed, "arrival_id", n_deliveries)
    )
    _replay(deliveries, "parquet", watch_feed, job)


def replay_uploads(
    uploads: DataFrame, job: StreamingJob, n_deliveries: int = 3
) -> None:
    """Run a streaming job over stored CSV uploads (``file_id``, ``line_text``), delivered as files."""
    deliveries = uploads.select(
        escape_leading_bom(F.col("line_text")),
        _delivery_number_column(uploads, "file_id", n_deliveries),
    )
    _replay(deliveries, "text", watch_readings, job)


def _replay(
    deliveries: DataFrame,
    file_format: str,
    read_stream: Callable[..., DataFrame],
    job: StreamingJob,
) -> None:
    """Stage all deliveries in one write, then move each to the input directory in turn and run the job."""
    spark = deliveries.sparkSession
    staging_dir = SharedPath(spark, create_working_folder(spark)) / "waiting"
    input_dir = SharedPath(spark, create_working_folder(spark))
    deliveries.write.save(str(staging_dir), file_format, partitionBy="delivery")
    writer = job(read_stream(spark, str(input_dir), recursiveFileLookup=True))
    delivery_ids = sorted(
        int(name.removeprefix("delivery="))
        for name in staging_dir.names()
        if name.startswith("delivery=")
    )
    for delivery_id in delivery_ids:
        (staging_dir / f"delivery={delivery_id}").move_to(input_dir / str(delivery_id))
        run_available_now(writer)
    if not delivery_ids:
        run_available_now(writer)


def _delivery_number_column(df: DataFrame, key: str, n_buckets: int) -> Column:
    """Build the ``delivery`` column, which range-partitions rows on a non-null key into roughly equal buckets."""
    quantiles = [i / n_buckets for i in range(1, n_buckets)]
    boundaries = (
        (df.agg(F.percentile_approx(key, quantiles)).first()[0] or [])
        if quantiles
        else []
    )
    return sum(
        ((F.col(key) > boundary).cast("int") for boundary in boundaries), F.lit(0)
    ).alias("delivery")
