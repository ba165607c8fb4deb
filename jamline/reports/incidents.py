"""Report the impact on traffic speed of accidents and roadworks in the road operator's incident log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.clock import (
    HOUR,
    is_weekend,
    time_slot_index,
    slot_start,
    wall_time,
)
from jamline.operators.readings import filter_positive_speed_series
from jamline.settings import ARCHIVE_SPAN, DEFAULT_SETTINGS, ExportSettings, TimeWindow
from jamline.sources.scratch import materialize
from jamline.sources.tables import load_table

_SENSOR_HOUR = ["sensor_id", "hour_no"]
_BASELINE_KEYS = ["sensor_id", "hour", "weekend"]


def measure_impact(
    incidents: DataFrame, readings: DataFrame, window: TimeWindow = ARCHIVE_SPAN
) -> DataFrame:
    """Return speed statistics per incident over ``[started_at, ended_at)``, and the ratio to the sensor's baseline.

    The baseline is the mean speed outside any incident, for the same hour and day type (weekday or weekend).
    ``n_compared`` counts the incident's readings that have a baseline. An incident with a null sensor, start or end
    matches no readings.

    Incidents overlap and can last for weeks, so they are never joined to individual readings. Instead, each sensor's
    hours are split into segments at incident boundaries, the readings are pre-aggregated per segment in one pass,
    and incidents are joined to whole segments.
    """
    incident_hours = materialize(_explode_by_hour(incidents, window))
    segments = materialize(
        _aggregate_speed_segments(
            filter_positive_speed_series(readings, window), incident_hours
        )
    )
    during_incident = (F.col("started_at") <= F.col("since")) & (
        F.col("since") < F.col("ended_at")
    )
    incident_segments = segments.join(incident_hours, _SENSOR_HOUR).filter(
        during_incident
    )
    baseline_segments = segments.join(
        incident_segments.select("sensor_id", "since"),
        ["sensor_id", "since"],
        "left_anti",
    )
    baselines = baseline_segments.groupBy(*_BASELINE_KEYS).agg(
        (F.sum("total") / F.sum("n")).alias("usual")
    )
    has_baseline = F.col("usual").isNotNull()
    impacts = (
        incident_segments.join(baselines, _BASELINE_KEYS, "left")
        .groupBy("incident_id")
        .agg(
            F.sum("n").alias("n_readings"),
            (F.sum("total") / F.sum("n")).alias("mean_velocity"),
            F.min("lowest").alias("lowest_velocity"),
            F.sum(F.when(has_baseline, F.col("n"))).alias("n_compared"),
            (
                F.sum(F.when(has_baseline, F.col("total")))
                / F.sum(F.col("usual") * F.col("n"))
            ).alias("speed_ratio"),
        )
    )
    all_incidents = incidents.select("incident_id", "sensor_id", "kind").join(
        impacts, "incident_id", "left"
    )
    return all_incidents.fillna(0, ["n_readings", "n_compared"])


def _explode_by_hour(incidents: DataFrame, window: TimeWindow) -> DataFrame:
    """Return one row per incident and hour it overlaps within the time window."""
    start = F.greatest("started_at", wall_time(window.start))
    end = F.least(
        F.col("ended_at") - F.lit(timedelta.resolution), wall_time(window.end)
    )
    valid_incidents = incidents.filter(
        F.col("sensor_id").isNotNull()
        & (F.col("started_at") < F.col("ended_at"))
        & (start <= end)
    )
    hour_index = F.explode(
        F.sequence(time_slot_index(start, HOUR), time_slot_index(end, HOUR))
    )
    return valid_incidents.select(
        "incident_id",
        "sensor_id",
        "started_at",
        "ended_at",
        hour_index.alias("hour_no"),
    )


def _aggregate_speed_segments(
    readings: DataFrame, incident_hours: DataFrame
) -> DataFrame:
    """Return the count, sum and minimum of each sensor's speeds from ``since`` to the next incident or hour boundary."""
    boundaries = incident_hours.select(
        *_SENSOR_HOUR, F.explode(F.array("started_at", "ended_at")).alias("cut")
    )
    in_hour_boundaries = boundaries.filter(
        time_slot_index(F.col("cut"), HOUR) == F.col("hour_no")
    )
    boundary_sets = materialize(
        in_hour_boundaries.groupBy(*_SENSOR_HOUR).agg(
            F.collect_set("cut").alias("cuts")
        )
    )
    latest_boundary = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= F.col("measured_at"))
    )
    segment_start = F.coalesce(latest_boundary, slot_start(F.col("hour_no"), HOUR))
    return (
        readings.withColumn("hour_no", time_slot_index(F.col("measured_at"), HOUR))
        .join(boundary_sets, _SENSOR_HOUR, "left")
        .groupBy(*_SENSOR_HOUR, segment_start.alias("since"))
        .agg(
            F.count("*").alias("n"),
            F.sum("speed").alias("total"),
            F.min("speed").alias("lowest"),
        )
        .withColumns({"hour": F.hour("since"), "weekend": is_weekend(F.col("since"))})
    )


def incident_impact(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the slowdown from each logged accident or roadwork against the baseline speed for comparable hours."""
    incidents = load_table(spark, data_dir, "incident_log")
    return measure_impact(
        incidents, load_table(spark, data_dir, "readings"), settings.window
    )
