"""Plain-text training sets partitioned by year or month, with per-partition overwrite."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from jamline.sources.filesystem import SharedPath
from jamline.sources.training_text import read_partitioned_lines


class PartitionedTextOutput:
    """Text output partitioned as ``path/key=value``. A trainer reading ``path`` sees exactly the current lines.

    New lines are written to a hidden staging directory and renamed into place, so readers never see a partially
    written partition. Replaced partitions move to ``path/_superseded``, which readers skip and the owner may purge.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._key = key

    def draft(self, lines: DataFrame) -> SharedPath:
        """Write ``line`` in one pass, partitioned by key, to a staging directory deleted on application exit."""
        staging_dir = self._root.new_temporary_folder("_draft") / "lines"
        lines.select("line", self._key).write.partitionBy(self._key).text(
            str(staging_dir)
        )
        return staging_dir

    def publish(self, staging_dir: SharedPath, partition_value: str | int) -> None:
        """Replace one partition with its staged lines, leaving it empty if none were staged."""
        partition_name = f"{self._key}={partition_value}"
        source = staging_dir / partition_name
        destination = self._root / partition_name
        source.make_folder()
        if destination.exists():
            destination.move_to(
                self._root / f"_superseded/{uuid4().hex}/{partition_name}"
            )
        source.move_to(destination)

    def read(self) -> DataFrame:
        """Read every ``line``, with its partition value as a string in the key column."""
        return read_partitioned_lines(self._spark, str(self._root), self._key)
