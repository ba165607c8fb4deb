"""Congestion reports: weekly profiles, weather effects, bottleneck rankings and jam episodes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamline.functions.clock import QUARTER_HOUR
from jamline.functions.features import feature_values
from jamline.functions.labels import jam_count_aggs
from jamline.functions.parsing import is_positive
from jamline.functions.weather import is_below_freezing, is_wet
from jamline.operators.examples import load_examples
from jamline.operators.medians import exact_medians
from jamline.operators.runs import find_state_runs
from jamline.operators.slots import count_slots, build_slot_bitmaps
from jamline.settings import DEFAULT_SETTINGS, ExportSettings


def compute_weekly_profile(examples: DataFrame) -> DataFrame:
    """Return the jam share and the exact median of finite positive speeds per sensor, weekday and hour."""
    group_keys = ["sensor_id", "weekday", "hour"]
    positive_speed = F.when(is_positive(F.col("speed")), F.col("speed"))
    histogram = examples.groupBy(
        "sensor_id", *feature_values("weekday", "hour"), positive_speed.alias("value")
    ).agg(F.count("*").alias("weight"), F.count_if("jam").alias("n_jams"))
    return exact_medians(histogram, group_keys).select(
        *group_keys,
        F.col("weight").alias("n_examples"),
        "n_jams",
        (F.col("n_jams") / F.col("weight")).alias("jam_share"),
        F.col("median").alias("median_velocity"),
    )


def compute_weather_effects(examples: DataFrame) -> DataFrame:
    """Return the jam share by period of the day, rain and frost, and its ``lift`` over the period's overall share."""
    weather_counts = examples.groupBy(
        *feature_values("period"),
        is_wet(unknown=None).alias("rain"),
        is_below_freezing(unknown=None).alias("frost"),
    ).agg(*jam_count_aggs())
    period_window = Window.partitionBy("period")
    jam_share = F.col("n_jams") / F.col("n_examples")
    period_share = F.sum("n_jams").over(period_window) / F.sum("n_examples").over(
        period_window
    )
    return weather_counts.withColumns(
        {
            "rain": _flag_to_category(F.col("rain"), "wet", "dry"),
            "frost": _flag_to_category(F.col("frost"), "yes", "no"),
            "jam_share": jam_share,
            "lift": F.try_divide(jam_share, period_share),
        }
    )


def rank_bottlenecks(examples: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's top sensors by jammed five-minute slots. Multiple readings in a slot count only once."""
    yearly_slot_counts = (
        build_slot_bitmaps(examples, *feature_values("year"), "sensor_id")
        .groupBy("year", "sensor_id")
        .agg(
            count_slots(F.col("jammed")).alias("jammed_slots"),
            count_slots(F.col("observed")).alias("observed_slots"),
        )
        .filter(F.col("jammed_slots") > 0)
    )
    rank = F.row_number().over(
        Window.partitionBy("year").orderBy(F.desc("jammed_slots"), "sensor_id")
    )
    ranked = yearly_slot_counts.select(
        "year", rank.alias("place"), "sensor_id", "jammed_slots", "observed_slots"
    )
    return ranked.filter(F.col("place") <= top_n)


def find_episodes(examples: DataFrame, max_gap: timedelta = QUARTER_HOUR) -> DataFrame:
    """Return runs of consecutive jammed timestamps per sensor. A timestamp is jammed if any of its examples is.

    An episode ends at a non-jammed timestamp or a reporting gap longer than ``max_gap``. ``cleared_at`` is that
    non-jammed timestamp, or null if the sensor stopped reporting instead.
    """
    jam_states = examples.groupBy("sensor_id", "measured_at").agg(
        F.bool_or("jam").alias("state"),
        F.min(F.when(F.col("jam"), F.col("speed"))).alias("speed"),
    )
    cleared_at = F.when(
        F.col("next_ts") <= F.col("last_ts") + F.lit(max_gap), F.col("next_ts")
    )
    return find_state_runs(jam_states, max_gap, keep=F.col("state")).select(
        "sensor_id",
        "first_ts",
        "last_ts",
        "n_times",
        "lowest_velocity",
        cleared_at.alias("cleared_at"),
    )


def _flag_to_category(flag: Column, if_true: str, if_false: str) -> Column:
    return F.when(flag, if_true).when(~flag, if_false).otherwise("unknown")


def jam_week_profile(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each sensor's jam share and median speed by weekday and hour."""
    return compute_weekly_profile(load_examples(spark, data_dir, settings))


def jam_rate_by_weather(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how rain and frost affect the jam share in each period of the day."""
    return compute_weather_effects(load_examples(spark, data_dir, settings))


def top_jammed_sensors(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each year's ten most congested sensors by time spent in jams."""
    return rank_bottlenecks(load_examples(spark, data_dir, settings))


def jam_episodes(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group labelled readings into jam episodes with their start time, end time and minimum speed."""
    return find_episodes(load_examples(spark, data_dir, settings))
