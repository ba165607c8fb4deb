"""Forecast whether a sensor will be jammed in 30 minutes, based on its traffic history."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamline.functions.clock import (
    HALF_HOUR,
    QUARTER_HOUR,
    is_weekend,
    time_slot_index,
    slot_start,
    wall_time,
)
from jamline.functions.parsing import is_positive
from jamline.functions.weather import is_below_freezing, is_wet
from jamline.models.effects import (
    SENSOR_EFFECT,
    TIME_EFFECT,
    WEATHER_EFFECT,
    fit_effects,
)
from jamline.operators.examples import load_examples
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.scratch import materialize

_EFFECTS = (
    ("jam_now", "mean_band"),
    ("last_band",),
    ("earlier_band",),
    TIME_EFFECT,
    ("jam_now", *TIME_EFFECT),
    ("jam_now", *WEATHER_EFFECT),
    SENSOR_EFFECT,
    SENSOR_EFFECT + TIME_EFFECT,
)

# Speeds are bucketed into bands of 10% of the top speed. The last band is open-ended.
_MAX_SPEED_BAND = 12


def build_forecast_cases(
    examples: DataFrame, horizon: timedelta = HALF_HOUR
) -> DataFrame:
    """Build one row per sensor and 15-minute slot where both that slot and the one ``horizon`` later have examples.

    ``jam_later`` is the label. All other columns are known by the end of the current slot: its speed bands, the
    speed band of the previous 30 minutes, the weather, and the calendar features of the target slot. Window
    functions process one row per slot, regardless of how often a sensor reports.
    """
    speed = F.col("speed")
    top_speed = F.col("top_speed")
    speed_ratio = F.when(is_positive(speed) & is_positive(top_speed), speed / top_speed)
    slot_stats = examples.groupBy(
        "sensor_id",
        time_slot_index(F.col("measured_at"), QUARTER_HOUR).alias("quarter"),
    ).agg(
        F.bool_or("jam").alias("jam_now"),
        F.avg(speed_ratio).alias("mean_ratio"),
        F.avg(F.when(F.minute("measured_at") % 15 >= 10, speed_ratio)).alias(
            "last_ratio"
        ),
        F.bool_or(is_wet()).alias("wet"),
        F.bool_or(is_below_freezing()).alias("frost"),
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("quarter")
    horizon_slots = horizon // QUARTER_HOUR
    target_time = slot_start(F.col("quarter") + horizon_slots, QUARTER_HOUR)
    return slot_stats.select(
        "sensor_id",
        slot_start(F.col("quarter"), QUARTER_HOUR).alias("quarter_start"),
        "jam_now",
        F.max("jam_now")
        .over(sensor_window.rangeBetween(horizon_slots, horizon_slots))
        .alias("jam_later"),
        _speed_band(F.col("mean_ratio")).alias("mean_band"),
        _speed_band(F.coalesce("last_ratio", "mean_ratio")).alias("last_band"),
        _speed_band(F.avg("mean_ratio").over(sensor_window.rangeBetween(-2, -1))).alias(
            "earlier_band"
        ),
        is_weekend(target_time).alias("weekend"),
        F.hour(target_time).alias("hour"),
        *WEATHER_EFFECT,
    ).filter(F.col("jam_later").isNotNull())


def train_and_forecast(
    examples: DataFrame, start: datetime, horizon: timedelta = HALF_HOUR
) -> DataFrame:
    """Train on cases whose target slot precedes ``start``, then predict a jam probability for cases from ``start`` on."""
    cases = materialize(build_forecast_cases(examples, horizon))
    train_df = cases.filter(F.col("quarter_start") < wall_time(start - horizon))
    model = fit_effects(train_df, F.col("jam_later"), _EFFECTS)
    return model.with_probability(
        cases.filter(F.col("quarter_start") >= wall_time(start))
    ).select(
        "sensor_id",
        "quarter_start",
        "jam_now",
        "jam_later",
        F.col("probability").alias("jam_probability"),
    )


def _speed_band(ratio: Column) -> Column:
    return F.when(ratio * 10 >= _MAX_SPEED_BAND, _MAX_SPEED_BAND).otherwise(
        F.floor(ratio * 10)
    )


def forecast_jam(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast, for every 15-minute slot of the last year, whether a sensor will be jammed 30 minutes later."""
    _, last_year = settings.window.split_off_last_year()
    return train_and_forecast(load_examples(spark, data_dir, settings), last_year.start)
