"""Local Spark session setup and temporary configuration overrides. The jobs run in any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def create_local_session(
    cores: int, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with parallelism tuned to ``cores`` rather than to a cluster."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("jamline")
    return builder.config(map={**defaults, **(options or {})}).getOrCreate()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL configuration value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def shuffle_tasks_of(spark: SparkSession, size: str) -> Iterator[None]:
    """Temporarily set the target shuffle partition size for adaptive query execution (AQE).

    Joins then split skewed partitions down to ``size``, and use a shuffled hash join instead of a sort-merge join
    when one side's partitions fit within it.
    """
    with (
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", size),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", size
        ),
        setting(spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", size),
    ):
        yield
