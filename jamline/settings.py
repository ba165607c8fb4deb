"""Export settings, validated on construction before any Spark job starts."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Self
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from jamline.functions.features import FEATURES, TIME_AND_WEATHER
from jamline.functions.labels import DEFAULT_JAM_FACTOR
from jamline.functions.lines import LAYOUTS
from jamline.functions.parsing import NUMBER_PATTERN, TIME_PATTERN


class SettingError(ValueError):
    """Raised for an invalid setting. ``status`` is an error code that identifies it, such as ``bad_factor``."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


@dataclass(frozen=True)
class TimeWindow:
    """An inclusive range of wall-clock time. It is empty if ``start`` is after ``end``."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise SettingError(
                "bad_window", "window bounds are wall-clock times and take no zone"
            )

    def __contains__(self, timestamp: datetime) -> bool:
        return self.start <= timestamp <= self.end

    def by_year(self) -> dict[int, "TimeWindow"]:
        """Split the window into one sub-window per calendar year."""
        return {
            year: TimeWindow(
                max(self.start, datetime.min.replace(year=year)),
                min(self.end, datetime.max.replace(year=year)),
            )
            for year in range(self.start.year, self.end.year + 1)
        }

    def split_off_last_year(self) -> tuple["TimeWindow", "TimeWindow"]:
        """Split the window into the parts before and within its last calendar year."""
        last_year_start = max(self.start, datetime(self.end.year, 1, 1))
        return TimeWindow(
            self.start, last_year_start - timedelta.resolution
        ), TimeWindow(last_year_start, self.end)


# The time range of the sensor archive, and the range of ids that the sensor network assigns.
ARCHIVE_SPAN = TimeWindow(
    datetime(2009, 1, 1, 0, 0, 0), datetime(2014, 12, 31, 23, 59, 59)
)
SENSOR_ID_RANGE = (182, 1222)


@dataclass(frozen=True)
class ExportSettings:
    """Settings for the content and output format of a training set.

    Attributes:
        jam_factor: Traffic slower than this fraction of the sensor's top speed is a jam. Must be in (0, 1].
        features: Any of the sixteen feature names. Order and duplicates are ignored. The label is
            derived from ``velocity``, so selecting that feature causes target leakage.
        window: Only readings measured in this time range are exported.
        layout: ``compact`` or ``padded``; see :mod:`jamline.functions.lines`.
        zone: The time zone of the sensors' clocks. Only affects the ``timestamp`` feature.
        strict: Fail on a reading that cannot be labelled instead of dropping it.
    """

    jam_factor: float = DEFAULT_JAM_FACTOR
    features: Sequence[str] = TIME_AND_WEATHER
    window: TimeWindow = ARCHIVE_SPAN
    layout: str = "compact"
    zone: str = "UTC"
    strict: bool = False

    def __post_init__(self) -> None:
        _validate_jam_factor(self.jam_factor)
        object.__setattr__(self, "features", _sort_features(self.features))
        if self.layout not in LAYOUTS:
            raise SettingError(
                "bad_layout",
                f"layout must be one of {list(LAYOUTS)}, not {self.layout!r}",
            )
        _validate_zone(self.zone)

    def within(self, window: TimeWindow) -> Self:
        """Return a copy of these settings with the given time window."""
        return replace(self, window=window)

    def changed(
        self,
        jam_factor: str | None = None,
        features: str | None = None,
        start: str | None = None,
        end: str | None = None,
    ) -> Self:
        """Return a copy with the given overrides, formatted as for :meth:`parse`. Other settings are unchanged."""
        return replace(
            self,
            jam_factor=(
                self.jam_factor if jam_factor is None else _parse_jam_factor(jam_factor)
            ),
            features=self.features if features is None else _parse_features(features),
            window=TimeWindow(
                (
                    self.window.start
                    if start is None
                    else _parse_bound(start, ARCHIVE_SPAN)
                ),
                self.window.end if end is None else _parse_bound(end, ARCHIVE_SPAN),
            ),
        )

    @classmethod
    def parse(
        cls,
        jam_factor: str | None,
        features: str | None,
        window_start: str | None = None,
        window_end: str | None = None,
        *,
        span: TimeWindow = ARCHIVE_SPAN,
        **options,
    ) -> Self:
        """Parse settings from user-supplied strings, validating them in argument order.

        Feature names are semicolon-separated, and ``;`` alone selects none. Bounds may have a ``T`` between
        date and time and must lie within ``span``. The window defaults to ``span`` unless both bounds are given.
        """
        return cls(
            _parse_jam_factor(jam_factor),
            _parse_features(features),
            _parse_window(window_start, window_end, span),
            **options,
        )


def _validate_jam_factor(jam_factor: float) -> None:
    if not 0 < jam_factor <= 1:
        raise SettingError(
            "bad_factor",
            f"the jam factor must be above 0 and at most 1, not {jam_factor}",
        )


def _validate_zone(zone: str) -> None:
    try:
        ZoneInfo(zone)
    except (ZoneInfoNotFoundError, ValueError, OSError) as error:
        raise SettingError("bad_zone", f"unknown time zone {zone!r}") from error


def _sort_features(names: Sequence[str]) -> tuple[str, ...]:
    if unknown := [name for name in names if name not in FEATURES]:
        raise SettingError(
            "bad_features",
            f"unknown features {unknown}; choose from {';'.join(FEATURES)}",
        )
    return tuple(name for name in FEATURES if name in names)


def _parse_jam_factor(text: str | None) -> float:
    if text is None or not re.fullmatch(NUMBER_PATTERN, text):
        raise SettingError(
            "bad_factor", f"the jam factor must be a number, not {text!r}"
        )
    jam_factor = float(text)
    _validate_jam_factor(jam_factor)
    return jam_factor


def _parse_features(text: str | None) -> tuple[str, ...]:
    if not text:
        raise SettingError(
            "bad_features", "no features given; ';' exports the labels alone"
        )
    stripped = text.rstrip(";")
    return _sort_features(stripped.split(";") if stripped else [])


def _parse_window(start: str | None, end: str | None, span: TimeWindow) -> TimeWindow:
    if start is None or end is None:
        return span
    return TimeWindow(_parse_bound(start, span), _parse_bound(end, span))


def _parse_bound(text: str, span: TimeWindow) -> datetime:
    normalized = text.replace("T", " ")
    try:
        bound = datetime.fromisoformat(normalized)
    except ValueError:
        bound = None
    if bound is None or not re.fullmatch(TIME_PATTERN, normalized):
        raise SettingError(
            "bad_window",
            f"a window bound must be a time like 2012-03-05T08:15:00, not {text!r}",
        )
    if bound not in span:
        raise SettingError(
            "bad_window", f"the bound {text} lies outside {span.start} to {span.end}"
        )
    return bound


DEFAULT_SETTINGS = ExportSettings()
