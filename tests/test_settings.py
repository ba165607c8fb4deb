import math
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jamline.functions.features import FEATURES
from jamline.settings import ARCHIVE_SPAN, ExportSettings, SettingError, TimeWindow


@pytest.mark.parametrize(
    ("parameters", "status"),
    [
        *(
            ((factor, "hour"), "bad_factor")
            for factor in (None, "", "0", "-0.2", "1.01", "0,5", "NaN", "0_1", "1d")
        ),
        *(
            (("0.5", features), "bad_features")
            for features in (None, "", "Hour", "hour; day", "hour;;day", ";hour")
        ),
        (("0.5", "hour", "2008-12-31T23:59:59", "2014-12-31T23:59:59"), "bad_window"),
        (("0.5", "hour", "2009-01-01T00:00:00", "2014-12-31T23:59:59.5"), "bad_window"),
        (("0.5", "hour", "2011-04-01", "2011-05-01"), "bad_window"),
        (("0.5", "hour", "2011-02-29T00:00:00", "2011-05-01T00:00:00"), "bad_window"),
        (("0.5", "hour", "2011-02-01t00:00:00", "2011-05-01T00:00:00"), "bad_window"),
        (("0.5", "hour", "2011-02-01T00:00:00Z", "2011-05-01T00:00:00"), "bad_window"),
        (("2", "speed", "soon", "later"), "bad_factor"),
        (("1", "speed", "soon", "later"), "bad_features"),
    ],
)
def test_parse_reports_first_invalid_parameter(parameters, status):
    with pytest.raises(SettingError) as exc_info:
        ExportSettings.parse(*parameters)
    assert exc_info.value.status == status


@pytest.mark.parametrize(
    "options",
    [
        {"jam_factor": math.nan},
        {"features": ["max_velocity"]},
        {"features": "hour"},
        {"layout": "x"},
        {"zone": "Mars"},
    ],
)
def test_constructor_rejects_invalid_settings(options):
    with pytest.raises(SettingError):
        ExportSettings(**options)


def test_time_window_rejects_timezone_aware_bounds():
    with pytest.raises(SettingError):
        TimeWindow(datetime(2012, 1, 1, tzinfo=UTC), datetime(2013, 1, 1))


@settings(database=None)
@given(st.lists(st.sampled_from(FEATURES)))
def test_parse_deduplicates_and_orders_features(feature_names):
    parsed_features = ExportSettings.parse("1", ";".join(feature_names) + ";").features
    assert list(parsed_features) == sorted(set(feature_names), key=FEATURES.index)


def test_parse_ignores_window_with_only_one_bound():
    assert (
        ExportSettings.parse("4e-1", "hour", "2031-01-01T00:00:00").window
        == ARCHIVE_SPAN
    )


def test_parse_accepts_custom_archive_span():
    span = TimeWindow(datetime(2020, 1, 1), datetime(2030, 1, 1))
    parsed = ExportSettings.parse(
        "1", "hour", "2021-01-01T00:00:00", "2020-06-01 00:00:00.1234567", span=span
    )
    assert parsed.window == TimeWindow(
        datetime(2021, 1, 1), datetime(2020, 6, 1, 0, 0, 0, 123456)
    )


def test_splitting_a_window_leaves_no_gap():
    window = TimeWindow(datetime(2012, 6, 1), datetime(2013, 2, 1))
    first_year = TimeWindow(window.start, datetime(2012, 12, 31, 23, 59, 59, 999_999))
    last_year = TimeWindow(datetime(2013, 1, 1), window.end)
    assert window.by_year() == {2012: first_year, 2013: last_year}
    assert window.split_off_last_year() == (first_year, last_year)
