"""The sixteen features available for a training set.

The expressions expect the columns of a training example: the nine string fields of a reading and ``measured_at``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamline.functions import clock
from jamline.functions.parsing import is_finite, parse_finite, parse_number

# Feature names in export index order.
FEATURES = (
    "sensor_id",
    "timestamp",
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "weekday",
    "period",
    "registration",
    "velocity",
    "rainfall",
    "temperature",
    "completeness",
    "latitude",
    "longitude",
)
TIME_OF_WEEK = ("hour", "weekday", "period")
TIME_AND_WEATHER = (*TIME_OF_WEEK, "rainfall", "temperature")

_CALENDAR_PARTS = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "hour": F.hour,
    "minute": F.minute,
    "weekday": clock.weekday,
    "period": clock.period,
}
CALENDAR_FEATURES = tuple(_CALENDAR_PARTS)
PASSTHROUGH_FEATURES = tuple(
    name for name in FEATURES if name not in ("timestamp", *CALENDAR_FEATURES)
)


def feature_value(name: str, zone: str = "UTC") -> Column:
    """Return a feature as a number. Passthrough features are null unless finite; only ``timestamp`` uses ``zone``."""
    if name in PASSTHROUGH_FEATURES:
        return parse_finite(F.col(name))
    if name == "timestamp":
        return clock.epoch_millis(F.col("measured_at"), zone)
    return _CALENDAR_PARTS[name](F.col("measured_at"))


def feature_values(*names: str) -> list[Column]:
    """Return one numeric column per feature, aliased to the feature name."""
    return [feature_value(name).alias(name) for name in names]


def format_feature(name: str, zone: str = "UTC") -> Column:
    """Format a feature as a string that training libraries can parse.

    Passthrough features keep their original text, trimmed, and are null unless finite.
    """
    if name in PASSTHROUGH_FEATURES:
        return F.when(is_finite(parse_number(F.col(name))), F.trim(name))
    return feature_value(name, zone).cast("string")
