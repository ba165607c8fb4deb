"""Tests for sharing a jam factor, feature list and time window across a study's jobs. The data is synthetic."""

import inspect
from dataclasses import replace
from datetime import datetime

import pytest

from jamline.catalog import discover_jobs, prepare_job
from jamline.plans.study import run_jobs_with_settings
from jamline.settings import ARCHIVE_SPAN, SettingError, TimeWindow
from tests.compare import assert_same_rows
from tests.tables import reading, make_report, write_tables


def test_every_labelling_job_accepts_settings():
    for name, job in discover_jobs().items():
        source = inspect.getsource(job)
        if (
            "load_examples" in source
            or "export" in name
            or name.startswith(("fit_", "predict_"))
        ):
            assert (
                "settings" in inspect.signature(job).parameters
                or name == "export_entry_point"
            )
            assert "load_examples(spark, data_dir)" not in source


def test_unspecified_settings_fall_back_to_job_defaults():
    defaults = prepare_job("export_padded_layout").keywords["settings"]
    overridden = prepare_job(
        "export_padded_layout", jam_factor="0.4", start="2012-01-01T00:00:00"
    ).keywords["settings"]
    assert defaults.layout == "padded"
    assert overridden == replace(
        defaults,
        jam_factor=0.4,
        window=TimeWindow(datetime(2012, 1, 1), ARCHIVE_SPAN.end),
    )


@pytest.mark.parametrize(
    "option",
    [{"jam_factor": "2"}, {"features": "speed"}, {"end": "soon"}, {"settings": "x"}],
)
def test_invalid_settings_are_rejected_before_reading_data(option):
    with pytest.raises(SettingError):
        prepare_job("jam_episodes", **option)


def test_study_applies_settings_to_every_job(spark, tmp_path):
    readings = [
        reading(ts="2010-06-30 23:59:59", velocity="junk"),
        reading(ts="2010-07-01 00:00:00", velocity="39"),
        reading(ts="2010-07-01 00:05:00", velocity="39", temperature="NaN"),
        reading(ts="2014-06-30 23:59:59", velocity="40"),
        reading(ts="2014-06-30 23:59:59.5", velocity="10"),
    ]
    data_dir = write_tables(
        tmp_path,
        readings=readings,
        reading_feed=[make_report(i, **row) for i, row in enumerate(readings)],
        reading_lines=[
            (1, i, ",".join(row.values())) for i, row in enumerate(readings)
        ],
        max_velocities=[("182", "100")],
    )
    export_jobs = [
        "export_with_quarantine",
        "export_per_sensor",
        "export_strict_files",
        "refresh_export_months",
    ]
    expected = [
        ("jam_episodes", 1, 2, None),
        *((name, 3, 2, 11) for name in export_jobs),
    ]
    assert_same_rows(
        run_jobs_with_settings(spark, data_dir, target=f"{tmp_path}/study"), expected
    )
    assert spark.read.parquet(
        f"{tmp_path}/study/export_with_quarantine/quarantine"
    ).isEmpty()


def test_study_returns_zero_counts_for_empty_tables(spark, empty_dir):
    assert_same_rows(
        run_jobs_with_settings(spark, empty_dir).drop("job"),
        [(0, 0, 0)] * 4 + [(0, 0, None)],
    )
