"""Pre-filter a table to rows with duplicate keys, without holding the other rows in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamline.session import setting
from jamline.sources.scratch import materialize


def filter_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], split_size: str
) -> DataFrame:
    """Return all rows with duplicate ``keys``, plus rare false positives from hash collisions.

    Use this as a pre-filter before an exact grouping. The first pass reads only the key columns and counts their
    hashes, with one task per ``split_size`` of input on both sides of the shuffle.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    hashes = df.select(key_hash.alias("key_hash"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", split_size):
        n_partitions = max(
            hashes.rdd.getNumPartitions(),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        with setting(spark, "spark.sql.shuffle.partitions", str(n_partitions)):
            duplicate_hashes = materialize(
                hashes.groupBy("key_hash")
                .count()
                .filter(F.col("count") > 1)
                .drop("count")
            )
    return df.join(duplicate_hashes, key_hash == duplicate_hashes.key_hash, "left_semi")
