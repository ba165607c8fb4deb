"""Tests for the physical plan properties that determine whether a job scales to a large archive."""

import re

import pytest

from jamline.functions.features import FEATURES
from jamline.operators.examples import build_training_lines
from jamline.plans.top_speeds import label_as_of_revisions
from jamline.reports.congestion import top_jammed_sensors
from jamline.reports.labels import jam_factor_sweep
from jamline.reports.traffic import hourly_sensor_traffic
from jamline.settings import ExportSettings
from jamline.sources.tables import load_inputs
from tests.compare import column


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def session(spark):
    """Return an isolated session whose config a test can safely modify."""
    return spark.newSession()


@pytest.mark.parametrize(
    "options", [{}, {"features": FEATURES}, {"layout": "padded"}, {"strict": True}]
)
def test_export_plan_has_no_shuffle_or_python_udf(spark, sample_dir, plan_of, options):
    plan = plan_of(
        build_training_lines(*load_inputs(spark, sample_dir), ExportSettings(**options))
    )
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"\bExchange\b|Python|Arrow", plan)


def test_export_pushes_down_time_filter_and_prunes_columns(spark, sample_dir, plan_of):
    plan = plan_of(
        build_training_lines(
            *load_inputs(spark, sample_dir), ExportSettings(features=["hour"])
        )
    )
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(ts,2009-01-01 00:00:00\).*LessThanOrEqual\(ts,2014-",
        plan,
    )
    assert "ReadSchema: struct<sensor_id:string,ts:string,velocity:string>" in plan


def test_timestamp_is_parsed_once_for_all_features(spark, sample_dir, plan_of):
    plan = plan_of(
        build_training_lines(
            *load_inputs(spark, sample_dir), ExportSettings(features=FEATURES)
        )
    )
    assert len(re.findall(r"try_cast\(ts#", plan)) == 1


@pytest.mark.parametrize("options", [{}, {"zone": "Europe/Berlin", "strict": True}])
def test_codegen_with_all_features_stays_below_jit_method_size_limit(
    session, sample_dir, plan_of, options
):
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lines_df = build_training_lines(
        *load_inputs(session, sample_dir), ExportSettings(features=FEATURES, **options)
    )
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", plan_of(lines_df, "codegen")),
            )
        )
        < 8000
    )


def test_lookup_table_above_broadcast_threshold_produces_same_lines(
    spark, session, awkward_dir, plan_of
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    lines_df = build_training_lines(*load_inputs(session, awkward_dir))
    assert "Broadcast" not in plan_of(lines_df)
    assert column(lines_df, "line") == column(
        build_training_lines(*load_inputs(spark, awkward_dir)), "line"
    )


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (hourly_sensor_traffic, 1),
        (jam_factor_sweep, 2),
        (label_as_of_revisions, 2),
        (top_jammed_sensors, 3),
    ],
)
def test_reports_scan_readings_once_with_expected_shuffle_count(
    spark, sample_dir, plan_of, job, n_shuffles
):
    plan = plan_of(job(spark, sample_dir))
    assert plan.count("/readings.parquet") == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == n_shuffles
    assert not re.search("CartesianProduct|NestedLoop", plan)
