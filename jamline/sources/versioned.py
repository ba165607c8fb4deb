"""Versioned Parquet tables with atomic commits.

Overwriting a directory in place can leave partial output if a job fails. Here every commit is an ordinary
Spark write to a new subdirectory, followed by a small JSON manifest that lists the active directories::

    table/write=1-3f9a2c1e/year_month=2012-03/part-...
    table/write=2-b04d77aa/year_month=2012-03/part-...
    table/_versions/0000000002.json

Readers use the latest manifest, so they always see a consistent snapshot. Nothing is deleted;
:meth:`VersionedTable.superseded_folders` lists the directories that a retention job can remove.
"""

import json
from collections.abc import Collection
from itertools import accumulate
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jamline.session import setting
from jamline.sources.filesystem import SharedPath

_UNPARTITIONED_KEY = ""
_MAX_FOLDERS_PER_PARTITION = 16


class VersionedTable:
    """A snapshot of a table's latest version when opened, plus any commits made through this instance.

    Concurrency is optimistic: a commit raises ``FileExistsError`` if another writer has committed in the meantime.
    Partition values must be simple strings such as ``2012-03``, with cardinality low enough to list.

    Attributes:
        version: The number of commits so far; 0 for a table that does not exist yet.
        notes: Metadata committed atomically with the rows, such as the last batch applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        """Open the table at ``path``, which need not exist yet."""
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._layout = {"schema": schema, "partition_by": partition_by}
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        manifest = _read_latest_manifest(self._root)
        if (
            manifest
            and (stored_partition_by := manifest["layout"]["partition_by"])
            != partition_by
        ):
            raise ValueError(
                f"{path} is divided by {stored_partition_by}, not by {partition_by}"
            )
        self.version: int = manifest.get("version", 0)
        self.notes: dict = manifest.get("notes", {})
        self._folders: dict[str, list[str]] = manifest.get("folders", {})

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table using the schema and partitioning recorded in its manifest."""
        if not (manifest := _read_latest_manifest(SharedPath(spark, path))):
            raise FileNotFoundError(f"there is no versioned table at {path}")
        return cls(
            spark,
            path,
            manifest["layout"]["schema"],
            manifest["layout"]["partition_by"],
        )

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data directories of the given partitions, or of the whole table."""
        selected = self._folders if partitions is None else sorted(set(partitions))
        return [
            f"{self._root}/{folder}"
            for value in selected
            for folder in self._folders.get(value, [])
        ]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in ``rows``."""
        return sorted(
            str(value)
            for (value,) in rows.select(self._partition_by).distinct().collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table."""
        return self._read_folders(self.folders(partitions))

    def balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that small partitions get one file and skewed ones many tasks. Row order is lost."""
        return (
            rows.hint("rebalance", self._partition_by) if self._partition_by else rows
        )

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None, **notes
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``."""
        replaced = set(self._folders if partitions is None else partitions)
        folders = {
            value: dirs
            for value, dirs in self._folders.items()
            if value not in replaced
        }
        self._commit(rows, folders, notes)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append rows, compacting the small directories of fragmented partitions in the same commit."""
        fragmented = (
            dirs
            for dirs in self._folders.values()
            if len(dirs) >= _MAX_FOLDERS_PER_PARTITION
        )
        to_compact = {
            folder for dirs in fragmented for folder in self._small_folders(dirs)
        }
        folders = {
            value: [name for name in dirs if name not in to_compact]
            for value, dirs in self._folders.items()
        }
        compaction_df = self._read_folders(
            [f"{self._root}/{name}" for name in to_compact]
        )
        self._commit(
            self.balanced(rows.to(self._schema).unionByName(compaction_df)),
            folders,
            notes,
        )

    def superseded_folders(self) -> list[str]:
        """Return directories that were replaced by later versions or orphaned by failed writes."""
        active_dirs = {folder for dirs in self._folders.values() for folder in dirs}
        return [
            f"{self._root}/{folder}"
            for write_dir in self._root.names()
            if write_dir.startswith("write=")
            and _parse_write_version(write_dir) <= self.version
            for folder in self._unused_parts(write_dir, active_dirs)
        ]

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", str(self._root)
        )
        return reader.parquet(*folders).select(*self._schema.names)

    def _small_folders(self, dirs: list[str]) -> list[str]:
        """Select as many directories to compact as possible, smallest first.

        Their total size must be at least twice that of the largest one selected, which limits write amplification.
        """
        sizes, names = zip(*sorted(((self._root / name).size(), name) for name in dirs))
        counts = (
            n
            for n, (size, total) in enumerate(zip(sizes, accumulate(sizes)), start=1)
            if total >= 2 * size
        )
        return list(names[: max(counts, default=0)])

    def _commit(
        self, rows: DataFrame, folders: dict[str, list[str]], notes: dict
    ) -> None:
        """Write rows to a new subdirectory and commit a manifest listing it along with the retained ``folders``."""
        version = self.version + 1
        notes = {**self.notes, **notes}
        write_dir = f"write={version}-{uuid4().hex[:8]}"
        # Per-file overhead makes even a small write worth parallelizing if it spans many date partitions.
        with setting(
            rows.sparkSession,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            "8k",
        ):
            rows.to(self._schema).write.parquet(
                f"{self._root}/{write_dir}", partitionBy=self._partition_by
            )
        for value, folder in self._folders_of(write_dir).items():
            folders[value] = [*folders.get(value, []), folder]
        manifest = {
            "version": version,
            "layout": self._layout,
            "notes": notes,
            "folders": folders,
        }
        (self._root / f"_versions/{version:010d}.json").publish_text(
            json.dumps(manifest, indent=1)
        )
        self.version, self.notes, self._folders = version, notes, folders

    def _folders_of(self, write_dir: str) -> dict[str, str]:
        if self._partition_by is None:
            return {_UNPARTITIONED_KEY: write_dir}
        prefix = f"{self._partition_by}="
        names = [
            name for name in (self._root / write_dir).names() if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): f"{write_dir}/{name}" for name in names}

    def _unused_parts(self, write_dir: str, active_dirs: set[str]) -> list[str]:
        dirs = self._folders_of(write_dir).values()
        return (
            [write_dir]
            if active_dirs.isdisjoint(dirs)
            else [folder for folder in dirs if folder not in active_dirs]
        )


def _read_latest_manifest(root: SharedPath) -> dict:
    manifest_files = [
        name for name in (root / "_versions").names() if name.endswith(".json")
    ]
    return (
        json.loads((root / f"_versions/{manifest_files[-1]}").read_text())
        if manifest_files
        else {}
    )


def _parse_write_version(write_dir: str) -> int:
    return int(write_dir.removeprefix("write=").partition("-")[0])
