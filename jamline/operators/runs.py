"""Run detection and interval merging for sensor time series, without sorting all of a sensor's readings in one task.

Both operators represent an interval with the columns ``sensor_id``, ``first_ts``, ``last_ts``, ``n_times`` and
``lowest_velocity``.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamline.functions.clock import HOUR, time_slot_index

Combiner = Callable[[str], Column]


def to_intervals(observations: DataFrame) -> DataFrame:
    """Convert each observation (``measured_at``, ``speed``) to an interval covering a single timestamp."""
    measured_at = F.col("measured_at")
    return observations.withColumns(
        {
            "first_ts": measured_at,
            "last_ts": measured_at,
            "n_times": F.lit(1),
            "lowest_velocity": F.col("speed"),
        }
    )


def find_state_runs(
    observations: DataFrame,
    max_gap: timedelta,
    keep: Column,
    block_duration: timedelta = HOUR,
) -> DataFrame:
    """Find each sensor's maximal runs of consecutive observations with the same ``state``, at most ``max_gap`` apart.

    Runs are first found within each time block. Only the first and last run of a block can cross its boundary,
    so only those are merged per sensor: at most two rows per block, regardless of the sensor's reporting rate.

    Args:
        observations: One row per ``sensor_id`` and ``measured_at``, with ``speed`` and a non-null ``state``.
        max_gap: Maximum gap between consecutive observations in a run.
        keep: Predicate selecting the completed runs to return. Applying it here drops the rest before the second shuffle.
        block_duration: Length of a time block. Does not affect the result.

    Returns:
        One interval per run, with its ``state`` and ``next_ts``, the sensor's next timestamp after the run, if any.
    """
    point_intervals = to_intervals(observations).withColumns(
        {
            "block": time_slot_index(F.col("measured_at"), block_duration),
            "next_ts": F.lit(None).cast("timestamp_ntz"),
        }
    )
    is_complete = (F.col("run_no") > 1) & F.col("next_ts").isNotNull()
    block_runs = _merge_adjacent_runs(point_intervals, max_gap).filter(
        ~is_complete | keep
    )
    rekeyed_runs = block_runs.withColumn("block", F.when(is_complete, F.col("block")))
    return (
        _merge_adjacent_runs(rekeyed_runs, max_gap).filter(keep).drop("block", "run_no")
    )


def merge_intervals(
    intervals: DataFrame, max_gap: timedelta, **extra_aggs: Combiner
) -> DataFrame:
    """Merge each sensor's intervals that overlap or are at most ``max_gap`` apart.

    Intervals are pre-aggregated, so the window processes at most one row per sensor and slot. ``extra_aggs`` maps
    additional columns to keep to their aggregate functions, such as ``F.sum``.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("first_ts")
    merge_cutoff = F.max("last_ts").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(max_gap)
    return (
        _merge_within_slots(intervals, max_gap, **extra_aggs)
        .withColumn("starts", F.col("first_ts") > merge_cutoff)
        .withColumn("spell_no", F.count_if("starts").over(sensor_window))
        .groupBy("sensor_id", "spell_no")
        .agg(*_interval_aggregates(**extra_aggs))
        .drop("spell_no")
    )


def _merge_within_slots(
    intervals: DataFrame, max_gap: timedelta, **extra_aggs: Combiner
) -> DataFrame:
    """Merge intervals that start in the same slot of length ``max_gap``, since they are always within the gap limit."""
    slot = time_slot_index(F.col("first_ts"), max_gap).alias("slot")
    return (
        intervals.groupBy("sensor_id", slot)
        .agg(*_interval_aggregates(**extra_aggs))
        .drop("slot")
    )


def _merge_adjacent_runs(runs: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge adjacent partial runs within a block. A run with a non-null ``next_ts`` has ended and is not extended."""
    block_window = Window.partitionBy("sensor_id", "block").orderBy("first_ts")
    continues_run = (
        F.lag("next_ts").over(block_window).isNull()
        & (F.lag("state").over(block_window) == F.col("state"))
        & (F.col("first_ts") <= F.lag("last_ts").over(block_window) + F.lit(max_gap))
    )
    flagged_runs = runs.withColumns(
        {
            "starts": ~F.coalesce(continues_run, F.lit(False)),
            "follower": F.coalesce("next_ts", F.lead("first_ts").over(block_window)),
        }
    )
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        flagged_runs.withColumn("run_no", F.count_if("starts").over(cumulative_window))
        .groupBy("sensor_id", "block", "run_no", "state")
        .agg(*_interval_aggregates(), F.max_by("follower", "first_ts").alias("next_ts"))
    )


def _interval_aggregates(**extra_aggs: Combiner) -> list[Column]:
    agg_funcs = {
        "first_ts": F.min,
        "last_ts": F.max,
        "n_times": F.sum,
        "lowest_velocity": F.min,
        **extra_aggs,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
