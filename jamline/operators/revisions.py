"""Merge revisions into the top speeds table and look up point-in-time top speeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamline.functions.clock import wall_time
from jamline.functions.parsing import parse_finite
from jamline.operators.latest import latest_per_key
from jamline.settings import TimeWindow
from jamline.sources.tables import TOP_SPEED_FIELDS


def max_top_speed_per_sensor(top_speeds: DataFrame) -> DataFrame:
    """Return one row per ``sensor_id`` with its maximum finite ``top_speed``, or null if it has none."""
    return top_speeds.groupBy(F.col("sensor_id_mv").alias("sensor_id")).agg(
        F.max(parse_finite(F.col("max_velocity"))).alias("top_speed")
    )


def filter_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Keep revisions that have a sensor id and either set a finite ``top_speed`` or delete it with a null."""
    raw_top_speed = F.col("max_velocity")
    return revisions.withColumn("top_speed", parse_finite(raw_top_speed)).filter(
        F.col("sensor_id_mv").isNotNull()
        & (raw_top_speed.isNull() | F.col("top_speed").isNotNull())
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision for each sensor."""
    return latest_per_key(
        filter_valid_revisions(revisions),
        ["sensor_id_mv"],
        ["revised_at", "revision_id"],
    )


def merge_revisions(top_speeds: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert each sensor's latest revision, replacing all of its rows, or deleting them if the value is null.

    The merge is idempotent.
    """
    latest_revisions = get_latest_revisions(revisions).select(*TOP_SPEED_FIELDS)
    unchanged = top_speeds.join(latest_revisions, "sensor_id_mv", "left_anti")
    return unchanged.unionByName(
        latest_revisions.filter(F.col("max_velocity").isNotNull())
    )


def with_effective_top_speed(
    readings: DataFrame, top_speeds: DataFrame, revisions: DataFrame, window: TimeWindow
) -> DataFrame:
    """Add the ``top_speed`` in effect at ``measured_at`` and the ``revision_id`` that set it, if any.

    Readings outside the window, or whose top speed was deleted or missing at that time, are dropped. This as-of
    join is an equi-join on sensor and year against validity periods, so the readings are never sorted.
    """
    periods = _build_validity_periods(top_speeds, revisions, window)
    measured_at = F.col("measured_at")
    join_condition = (
        (F.col("sensor_id") == F.col("listed_id"))
        & (F.year(measured_at) == F.col("valid_year"))
        & measured_at.between(F.col("valid_from"), F.col("valid_through"))
    )
    return readings.join(periods, join_condition).select(
        *readings.columns, "top_speed", "revision_id"
    )


def _build_validity_periods(
    top_speeds: DataFrame, revisions: DataFrame, window: TimeWindow
) -> DataFrame:
    """Build one row per top speed and year in which it was in effect. Only the manual revision history is sorted."""
    valid_revisions = filter_valid_revisions(revisions).withColumnRenamed(
        "sensor_id_mv", "sensor_id"
    )
    history = max_top_speed_per_sensor(top_speeds).unionByName(
        valid_revisions, allowMissingColumns=True
    )
    history_window = Window.partitionBy("sensor_id").orderBy(
        F.asc_nulls_first("revised_at"), "revision_id"
    )
    period_end = F.lead("revised_at").over(history_window) - F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    return (
        history.select(
            F.col("sensor_id").alias("listed_id"),
            "top_speed",
            "revision_id",
            F.greatest("revised_at", wall_time(window.start)).alias("valid_from"),
            F.least(period_end, wall_time(window.end)).alias("valid_through"),
        )
        .filter(
            F.col("top_speed").isNotNull()
            & (F.col("valid_from") <= F.col("valid_through"))
        )
        .withColumn(
            "valid_year",
            F.explode(F.sequence(F.year("valid_from"), F.year("valid_through"))),
        )
    )
