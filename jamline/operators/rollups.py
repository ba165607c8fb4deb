"""Helpers for fixed-shape aggregations: calendar rollups and per-column summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar_rollup(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per ``year`` and ``month``, per year (month 0) and overall (year 0, month 0)."""
    return df.rollup("year", "month").agg(*aggregates).fillna(0, ["year", "month"])


def explode_with_position(array: Column | str, name: str) -> Column:
    """Explode a non-empty array into one row per element, with its index in ``pos``.

    Uses ``posexplode_outer`` because for ``posexplode`` Catalyst infers a filter that recomputes the whole array.
    """
    return F.posexplode_outer(array).alias("pos", name)


def map_positions_to_names(
    summary: DataFrame,
    key_col: str,
    names: Sequence[str | int],
    count_cols: Sequence[str],
) -> DataFrame:
    """Replace a summary's ``pos`` index with the matching name in ``key_col``, returning one row per name.

    The summary must have at most one row per name. Missing names get 0 in ``count_cols`` and null elsewhere.
    """
    single_row_df = summary.sparkSession.range(1, numPartitions=1)
    names_df = single_row_df.select(
        F.posexplode(F.lit(list(names))).alias("pos", key_col)
    )
    return (
        names_df.join(F.broadcast(summary), "pos", "left")
        .drop("pos")
        .fillna(0, list(count_cols))
    )
