"""The readings archive, with upserts of new, duplicate and corrected reports."""

from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.parsing import is_time, parse_time
from jamline.operators.latest import latest_per_key
from jamline.operators.readings import with_time
from jamline.session import broadcast_limit, setting
from jamline.sources.scratch import materialize, resolve_output_path
from jamline.sources.tables import FEED_SCHEMA, READING_FIELDS, load_table
from jamline.sources.versioned import VersionedTable

# The timestamp comes first because sorts are fastest when the leading column has few ties.
_KEY_COLUMNS = ["measured_at", "sensor_id"]
_ARRIVAL_ORDER_COLUMNS = ["arrived_at", "arrival_id"]

# Supported partition columns, each mapped to the length of the timestamp prefix used as its value.
_PARTITION_PREFIX_LENGTHS = {"year_month": len("yyyy-MM"), "date": len("yyyy-MM-dd")}

# Size of one broadcast key, excluding the sensor id string.
_KEY_SIZE_BYTES = 24
_ROWS_PER_TASK = 500_000


class Archive:
    """Raw readings, partitioned by ``date`` or, for low daily volumes, by ``year_month``.

    A reading is keyed by its exact sensor id and parsed timestamp. Rows from the feed retain
    ``arrived_at`` and ``arrival_id``, so merges are idempotent and batches can be applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str, divided_by: str = "date"):
        self._divided_by = divided_by
        self._partition = {
            divided_by: _partition_value(
                F.col("ts"), _PARTITION_PREFIX_LENGTHS[divided_by]
            )
        }
        self.table = VersionedTable(
            spark, path, f"{FEED_SCHEMA}, {divided_by} string", divided_by
        )

    def store(self, readings: DataFrame) -> None:
        """Initialize the archive with these readings, including duplicates and rows without a valid key."""
        if self.table.version:
            raise FileExistsError(
                "the archive already holds readings; merge new reports into it instead"
            )
        null_arrival = {"arrival_id": F.lit(None), "arrived_at": F.lit(None)}
        self.table.replace(
            self.table.balanced(readings.withColumns(self._partition | null_arrival)),
            merged=False,
        )

    def merge(self, feed: DataFrame) -> None:
        """Upsert the last report to arrive for each key, replacing all stored rows with that key.

        Reports without a valid key are skipped. Only changed partitions are rewritten, in one atomic commit.
        Their unchanged rows are copied without a shuffle, unless the feed is too large to broadcast.
        """
        self.merge_dated(with_time(feed, window=None))

    def merge_dated(self, reports: DataFrame) -> list[str]:
        """Like :meth:`merge`, for reports whose timestamp is already parsed into ``measured_at``.

        Returns every partition that has a report, even if the report is skipped or changes nothing.
        """
        latest = materialize(
            latest_per_key(reports, _KEY_COLUMNS, _ARRIVAL_ORDER_COLUMNS).withColumns(
                self._partition
            )
        )
        affected_partitions = self.table.partitions_of(latest)
        candidates = latest.filter(F.col("sensor_id").isNotNull())
        if self.table.folders(affected_partitions):
            self._rewrite_with(self._news_among(candidates, affected_partitions))
        elif not candidates.isEmpty():
            self.table.replace(
                self.table.balanced(candidates), affected_partitions, merged=True
            )
        return affected_partitions

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given month or date partitions, or the whole archive by default."""
        return self.table.read(partitions)

    def _news_among(
        self, candidates: DataFrame, partitions: Collection[str]
    ) -> DataFrame:
        """Return reports that arrived after every stored row with their key. On the first merge, all qualify."""
        if self.table.notes.get("merged") is False:
            return candidates
        incoming = candidates.select(
            *_KEY_COLUMNS, F.struct(*_ARRIVAL_ORDER_COLUMNS).alias("offered")
        )
        from_feed = self._identified(partitions).filter(F.col("arrival_id").isNotNull())
        up_to_date = from_feed.join(incoming, _KEY_COLUMNS).filter(
            F.struct(*_ARRIVAL_ORDER_COLUMNS) >= F.col("offered")
        )
        return materialize(
            candidates.join(up_to_date.select(*_KEY_COLUMNS), _KEY_COLUMNS, "left_anti")
        )

    def _rewrite_with(self, updates: DataFrame) -> None:
        """Rewrite the partitions that have updates. One pass finds them and the sizes that decide the join strategy."""
        key_bytes = F.sum(F.octet_length("sensor_id") + _KEY_SIZE_BYTES)
        sizes = updates.groupBy(self._divided_by).agg(F.count("*"), key_bytes).collect()
        if update_counts := Counter({value: n_rows for value, n_rows, _ in sizes}):
            unchanged = self._untouched_by(
                updates, update_counts, sum(n_bytes for _, _, n_bytes in sizes)
            )
            rows = unchanged.unionByName(self.table.balanced(updates))
            # By default Spark shuffles on all join keys, even if both sides are already partitioned by one of them.
            with setting(
                rows.sparkSession,
                "spark.sql.requireAllClusterKeysForCoPartition",
                "false",
            ):
                self.table.replace(rows, sorted(update_counts), merged=True)

    def _untouched_by(
        self, updates: DataFrame, update_counts: Counter[str], n_bytes: int
    ) -> DataFrame:
        """Return the stored rows that the updates do not replace, for the partitions in ``update_counts``."""
        stored = self._identified(update_counts)
        if n_bytes <= broadcast_limit(stored.sparkSession):
            return stored.join(
                F.broadcast(updates.select(*_KEY_COLUMNS)), _KEY_COLUMNS, "left_anti"
            )
        return self._subtract_by_partition(
            stored, updates.select(*_KEY_COLUMNS, self._divided_by), update_counts
        )

    def _subtract_by_partition(
        self, stored: DataFrame, keys: DataFrame, key_counts: Counter[str]
    ) -> DataFrame:
        """Anti-join ``stored`` with ``keys``, keeping each table partition's rows in few tasks.

        After a shuffle by key, every task would write a file to every partition, so each small partition goes to a
        single task. Large ones are joined by key, where Spark can split skewed keys, and rebalanced afterwards.
        """
        partition = F.col(self._divided_by)
        sizes = key_counts + Counter(dict(stored.groupBy(partition).count().collect()))
        is_large = partition.isin(
            [value for value, n_rows in sizes.items() if n_rows > _ROWS_PER_TASK]
        )
        n_small_rows = sum(
            n_rows for n_rows in sizes.values() if n_rows <= _ROWS_PER_TASK
        )
        n_tasks = max(
            stored.sparkSession.sparkContext.defaultParallelism,
            n_small_rows // _ROWS_PER_TASK,
        )
        small_stored, small_keys = (
            df.filter(~is_large).repartition(n_tasks, partition)
            for df in (stored, keys)
        )
        # Use a left outer join: Spark would push an anti-join below the repartition and shuffle twice.
        flagged_keys = small_keys.withColumn("replaced", F.lit(True)).hint(
            "shuffle_hash"
        )
        small = (
            small_stored.join(flagged_keys, keys.columns, "left")
            .filter(F.col("replaced").isNull())
            .drop("replaced")
        )
        large = stored.filter(is_large).join(
            keys.filter(is_large), keys.columns, "left_anti"
        )
        return small.unionByName(self.table.balanced(large))

    def _identified(self, partitions: Collection[str]) -> DataFrame:
        return self.read(partitions).withColumn("measured_at", parse_time(F.col("ts")))


def _partition_value(ts: Column, width: int) -> Column:
    return F.when(is_time(ts), F.substring(ts, 1, width)).otherwise("undated")


def upsert_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    divided_by: str = "date",
    target: str | None = None,
) -> DataFrame:
    """Initialize the archive from the readings if needed, upsert the feed and return the archived rows."""
    archive = Archive(spark, resolve_output_path(spark, target, "archive"), divided_by)
    if not archive.table.version:
        archive.store(load_table(spark, data_dir, "readings"))
    archive.merge(load_table(spark, data_dir, "reading_feed"))
    return archive.read().select(*READING_FIELDS, "arrival_id")
