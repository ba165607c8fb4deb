"""Calibrate a jam factor for each sensor by clustering its speeds into two groups.

One-dimensional k-means with k=2 needs only the count and sum of the values on each side of a midpoint. Spark
aggregates each sensor's speed ratios into a fixed number of bins, and the algorithm iterates on that histogram as
long as the midpoint falls between bins. If it falls inside a bin, Spark re-aggregates that sensor with the bin
split at the midpoint. The result is exact, and no task holds more than one sensor's bins in memory.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.parsing import is_positive
from jamline.operators.examples import load_examples
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.scratch import materialize

_INITIAL_STATE = {"n_slow": -1, "slow_centre": 0.25, "fast_centre": 0.75}
_STATE_SCHEMA = "sensor_id string, n_examples bigint, n_slow bigint, slow_centre double, fast_centre double, settled boolean"


def suggest_jam_factors(
    examples: DataFrame, min_examples: int = 50, n_bins: int = 2**16
) -> DataFrame:
    """Cluster each sensor's ratios of speed to top speed into a slow and a fast group, using only ratios in (0, 1].

    Returns ``n_examples``, ``n_slow``, ``slow_centre``, ``fast_centre`` and their midpoint ``jam_factor`` for
    sensors with at least ``min_examples`` ratios. ``n_bins`` does not affect the result.
    """
    speed = F.col("speed")
    top_speed = F.col("top_speed")
    valid_examples = examples.filter(
        is_positive(top_speed) & (speed > 0) & (speed <= top_speed)
    )
    ratios = materialize(
        valid_examples.groupBy("sensor_id", (speed / top_speed).alias("ratio")).count()
    )
    states = materialize(
        _run_two_means(
            ratios.withColumns(
                {name: F.lit(value) for name, value in _INITIAL_STATE.items()}
            ),
            n_bins,
        )
    )
    while not (unconverged := states.filter(~F.col("settled"))).isEmpty():
        states = materialize(
            states.filter("settled").unionByName(
                _run_two_means(ratios.join(unconverged, "sensor_id"), n_bins)
            )
        )
    return (
        states.filter(F.col("n_examples") >= min_examples)
        .drop("settled")
        .withColumn("jam_factor", _midpoint())
    )


def _midpoint() -> Column:
    return (F.col("slow_centre") + F.col("fast_centre")) / 2


def _run_two_means(ratios: DataFrame, n_bins: int) -> DataFrame:
    ratio = F.col("ratio")
    bin_keys = F.floor(ratio * n_bins).alias("bin"), (ratio < _midpoint()).alias(
        "is_slow"
    )
    bins = ratios.groupBy("sensor_id", *_INITIAL_STATE, *bin_keys).agg(
        F.min(ratio).alias("low"),
        F.max(ratio).alias("high"),
        F.sum("count").alias("count"),
        F.sum(ratio * F.col("count")).alias("total"),
    )
    return bins.groupBy("sensor_id").applyInArrow(_run_two_means_on_bins, _STATE_SCHEMA)


def _run_two_means_on_bins(bins: pa.Table) -> pa.Table:
    """Update one sensor's centroids until the assignments converge or the midpoint falls inside a bin."""
    bins = bins.sort_by("low")
    low, high, count, total = (
        bins[name].to_numpy() for name in ("low", "high", "count", "total")
    )
    state = {name: bins[name][0].as_py() for name in ("sensor_id", *_INITIAL_STATE)}
    while True:
        midpoint = (state["slow_centre"] + state["fast_centre"]) / 2
        is_slow = high < midpoint
        midpoint_in_bin = bool(np.any(~is_slow & (low < midpoint)))
        if midpoint_in_bin or count[is_slow].sum() == state["n_slow"]:
            return pa.Table.from_pylist(
                [{**state, "n_examples": count.sum(), "settled": not midpoint_in_bin}]
            )
        state["n_slow"] = count[is_slow].sum()
        for centroid_key, mask in (("slow_centre", is_slow), ("fast_centre", ~is_slow)):
            if mask.any():
                state[centroid_key] = total[mask].sum() / count[mask].sum()


def calibrate_jam_factor(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest a jam factor per sensor by clustering its speeds into a congested and a free-flowing group."""
    return suggest_jam_factors(load_examples(spark, data_dir, settings))
