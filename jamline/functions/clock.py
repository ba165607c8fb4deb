"""Calendar fields, time slots and epoch conversion for wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these timestamps through the session time zone and
give wrong results around daylight saving time (DST) transitions, so this module uses interval arithmetic instead.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

FIVE_MINUTES = timedelta(minutes=5)
QUARTER_HOUR = timedelta(minutes=15)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)

_DAY_MILLIS = 86_400_000


def wall_time(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the datetime in the system time zone."""
    return F.lit(dt.isoformat(" ")).cast("timestamp_ntz")


def weekday(time: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(time) + 1


def is_weekend(time: Column) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return weekday(time) >= 6


def period(time: Column) -> Column:
    """Return the six-hour period of the day: 1 from 06:00, 2 from 12:00, 3 from 18:00 and 4 from midnight."""
    return ((F.hour(time) + 18) % 24 / 6).cast("int") + 1


def year_month(time: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return F.concat_ws(
        "-",
        F.lpad(F.year(time).cast("string"), 4, "0"),
        F.lpad(F.month(time).cast("string"), 2, "0"),
    )


def format_date(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return time.cast("date").cast("string")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def time_slot_index(time: Column, duration: timedelta) -> Column:
    """Return the index of the slot containing the timestamp. Indexes count from year 1, so they are never negative."""
    return F.floor(
        seconds_between(wall_time(datetime.min), time) / duration.total_seconds()
    )


def slot_start(slot_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the slot with the given index."""
    return wall_time(datetime.min) + F.lit(duration) * slot_index


def epoch_millis(time: Column, zone: str = "UTC") -> Column:
    """Convert a local timestamp in ``zone`` to Unix epoch milliseconds, rounded down.

    An ambiguous time (DST overlap) resolves to the later instant. A nonexistent time (DST gap) uses the
    UTC offset from before the transition.
    """
    date = time.cast("date")
    millis_of_day = ((time - date.cast("timestamp_ntz")) * 1000).cast("bigint")
    local_millis = F.unix_date(date).cast("bigint") * _DAY_MILLIS + millis_of_day
    return (
        local_millis
        if zone == "UTC"
        else _wall_clock_to_latest_instant(local_millis, zone)
    )


def _wall_clock_to_latest_instant(local_millis: Column, zone: str) -> Column:
    def to_local_millis(instant: Column) -> Column:
        return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(instant), zone))

    # Spark resolves an ambiguous time to the earlier instant. The later one, if any, has the next day's UTC offset.
    earlier = F.unix_millis(F.to_utc_timestamp(F.timestamp_millis(local_millis), zone))
    next_day = earlier + _DAY_MILLIS
    later = local_millis - (to_local_millis(next_day) - next_day)
    return F.when(to_local_millis(later) == local_millis, later).otherwise(earlier)
