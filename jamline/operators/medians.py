"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamline.sources.scratch import materialize

_NUM_BINS = 32


def exact_medians(
    histogram: DataFrame, keys: Sequence[str], max_values: int = 100_000
) -> DataFrame:
    """Compute the exact ``median`` of each group, averaging the middle two values for an even count.

    Spark's exact percentile holds all distinct values of a group in one task. Groups with more than
    ``max_values`` distinct values are reduced first by clamping them to a range that contains the median,
    which leaves the median unchanged. Each iteration reduces a group's cardinality by roughly 16x or more.

    Args:
        histogram: One row per group and ``value``, with its count in ``weight``. Null values do not count
            towards the median. Any other columns must be additive.
        keys: The grouping columns, which must be non-null.
        max_values: Maximum number of values a task holds per group; at least 8. Does not affect the result.

    Returns:
        The keys, ``median``, and the per-group sums of ``weight`` and any other columns.
    """
    if max_values < 8:
        raise ValueError("max_values must be at least 8")
    sum_aggs = [
        F.sum(name).alias(name)
        for name in histogram.columns
        if name not in (*keys, "value")
    ]
    histogram = materialize(histogram)
    while not (
        large_groups := _find_high_cardinality_groups(histogram, keys, max_values)
    ).isEmpty():
        bounds = _find_median_bounds(
            histogram.join(large_groups, list(keys), "left_semi"), keys
        )
        value = F.col("value")
        low = F.col("low")
        high = F.col("high")
        clamped = (
            F.when(value < low, low)
            .when(value > high, high)
            .otherwise(value)
            .alias("value")
        )
        histogram = materialize(
            histogram.join(bounds, list(keys), "left")
            .groupBy(*keys, clamped)
            .agg(*sum_aggs)
        )
    return histogram.groupBy(*keys).agg(
        F.percentile("value", 0.5, F.col("weight")).alias("median"), *sum_aggs
    )


def _find_high_cardinality_groups(
    histogram: DataFrame, keys: Sequence[str], max_values: int
) -> DataFrame:
    return histogram.groupBy(*keys).count().filter(F.col("count") > max_values)


def _find_median_bounds(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``low`` and ``high`` bounds on each group's median. Bin edges are approximate; counts are exact."""
    values = histogram.filter(F.col("value").isNotNull())
    quantiles = [i / _NUM_BINS for i in range(1, _NUM_BINS)]
    bin_edges = materialize(
        values.groupBy(*keys).agg(
            F.percentile_approx("value", quantiles, 1000).alias("edges")
        )
    )
    bin_no = F.size(F.filter("edges", lambda edge: edge < F.col("value"))).alias(
        "bin_no"
    )
    bins = (
        values.join(bin_edges, list(keys))
        .groupBy(*keys, bin_no)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("weight").alias("weight"),
        )
    )
    group_window = Window.partitionBy(*keys)
    cumulative_bins = bins.withColumns(
        {
            "through": F.sum("weight").over(group_window.orderBy("bin_no")),
            "total": F.sum("weight").over(group_window),
        }
    )
    contains_median = F.col("total").between(
        2 * (F.col("through") - F.col("weight")), 2 * F.col("through")
    )
    bounds = (
        cumulative_bins.filter(contains_median)
        .groupBy(*keys)
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    return materialize(bounds)
