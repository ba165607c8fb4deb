"""Read and write training data in LIBSVM (``label index:value``) format."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.features import CALENDAR_FEATURES
from jamline.sources.filesystem import SharedPath

# Spark's data source name for this format, also used as the suffix of timestamped output directories.
FORMAT = "libsvm"


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column to a new directory. Raise ``FileExistsError`` if the path already exists."""
    SharedPath(lines.sparkSession, path).require_new()
    lines.select("line").write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files verbatim into the ``line`` column."""
    return spark.read.schema("line string").text(path)


def read_partitioned_lines(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read lines from ``key=value`` partitions, with the partition value as a string in the ``key`` column."""
    schema = f"line string, {key} string"
    if not SharedPath(spark, f"{path}/{key}=*/part-*").has_match():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).text(path)


def read_values(spark: SparkSession, path: str, features: Sequence[str]) -> DataFrame:
    """Parse compact-layout files into ``label`` and one numeric column per exported feature, null where omitted."""
    feature_types = {"timestamp": "bigint"} | dict.fromkeys(CALENDAR_FEATURES, "int")
    line = F.col("line")
    tokens = F.str_to_map(
        F.concat(F.lit("label:"), line), F.lit(" "), F.lit(":")
    ).alias("tokens")
    values = (
        F.col("tokens")[str(index)].cast(feature_types.get(name, "double")).alias(name)
        for index, name in enumerate(features, start=1)
    )
    return (
        read_lines(spark, path)
        .select(tokens)
        .select(F.col("tokens")["label"].cast("int").alias("label"), *values)
    )


def read_vectors(spark: SparkSession, path: str, n_features: int) -> DataFrame:
    """Load files with MLlib's LIBSVM reader as ``label`` and a ``features`` vector in which omitted values are 0.

    Reading fails on malformed lines and on indices that are not ascending or exceed ``n_features``.
    """
    return spark.read.format(FORMAT).option("numFeatures", n_features).load(path)


def format_run_timestamp(run_time: datetime) -> str:
    """Format a run timestamp, such as ``17-2-5T97`` for 09:07 on 5 February 2017.

    Fields are not zero-padded, so 01:11 and 11:01 on the same day collide.
    """
    return f"{run_time.year - 2000}-{run_time.month}-{run_time.day}T{run_time.hour}{run_time.minute}"


def timestamped_path(prefix: str, run_time: datetime) -> str:
    """Return a run's output path. No separator is added, so a directory prefix must end with a slash."""
    return f"{prefix}{format_run_timestamp(run_time)}.{FORMAT}"
