"""Last-write-wins deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by the ``order_by`` columns.

    Uses an aggregation rather than a ranking window, so each task shuffles one row per key, even for hot keys.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*").select(*df.columns)
