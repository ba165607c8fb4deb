"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from jamline.sources.filesystem import SharedPath


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jamline-"))
    return sc.getCheckpointDir()


def resolve_output_path(spark: SparkSession, target: str | None, name: str) -> str:
    """Return ``target`` if given, otherwise a unique path in the shared directory."""
    return target or f"{get_shared_folder(spark)}/{name}-{uuid4().hex}"


def create_working_folder(spark: SparkSession) -> str:
    """Create an empty directory under the shared directory that is deleted when the application exits."""
    return str(SharedPath(spark, get_shared_folder(spark)).new_temporary_folder("work"))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet table and return a DataFrame that reads from it."""
    SharedPath(rows.sparkSession, path).require_new()
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows to a temporary Parquet table to avoid recomputing them on each use.

    Unlike a cache, the table survives executor loss. It also gives Spark accurate size statistics, so a
    downstream join broadcasts it only if it is actually small.
    """
    return write_table(rows, f"{create_working_folder(rows.sparkSession)}/rows")
