"""Tests for models with no reference solution: holdout accuracy, temporal leakage and degenerate input."""

import json
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from jamline.catalog import discover_jobs
from jamline.models.effects import (
    CONTEXT_EFFECTS,
    EffectModel,
    fit_effects,
    add_context_features,
)
from jamline.models.forecast import train_and_forecast, forecast_jam
from jamline.models.incidents import detect_traffic_incidents
from jamline.models.prediction import (
    filter_positive_speeds,
    predict_jam,
    predict_velocity,
    train_jam_model,
    with_jam_probability,
)
from jamline.models.selection import default_candidates, tune_jam_classifier
from jamline.operators.examples import build_labelled_examples, load_examples
from jamline.plans.study import run_jobs_with_settings
from jamline.sources.tables import load_inputs
from jamline.statements import get_job_sql
from tests.compare import assert_same_rows
from tests.scans import with_read_counter
from tests.tables import make_df, reading, write_tables

NEW_YEAR = datetime(2014, 1, 1)


@pytest.fixture(scope="module")
def larger_dir(data_root):
    return str(data_root / "sf0.01")


def area_under_roc(scored_df) -> float:
    scores_pdf = scored_df.select("label", "jam_probability").toPandas()
    jam_ranks = scores_pdf.jam_probability.rank()[scores_pdf.label == 0]
    return (jam_ranks.mean() - (len(jam_ranks) + 1) / 2) / (
        len(scores_pdf) - len(jam_ranks)
    )


def test_jam_model_meets_holdout_auc_and_scores_identically_after_reload(
    spark, larger_dir, tmp_path
):
    scored_df = predict_jam(spark, larger_dir, target=str(tmp_path))
    assert area_under_roc(scored_df) >= 0.8
    holdout_df = load_examples(spark, larger_dir).where(F.year("measured_at") == 2014)
    rescored_df = with_jam_probability(
        holdout_df, EffectModel.load(spark, f"{tmp_path}/model")
    )
    assert_same_rows(scored_df, rescored_df.select(*scored_df.columns).collect())
    assert not {"velocity", "speed", "registration"} & set(
        json.loads((tmp_path / "features.json").read_text())
    )


def test_fit_effects_converges(spark, larger_dir):
    features_df = add_context_features(load_examples(spark, larger_dir))
    model = fit_effects(features_df, F.col("jam"), CONTEXT_EFFECTS[-1:], shrinkage=10)
    terms = model.with_probability(features_df).groupBy(
        *CONTEXT_EFFECTS[-1], "log_odds"
    )
    terms = terms.agg(
        F.sum(F.col("jam").cast("int") - F.col("probability")).alias("residual")
    ).toPandas()
    intercept = model.weights.where("term = '0'").first().weight
    # At the optimum, each term's residual is offset by the shrinkage prior: 20 pseudo-observations of each outcome.
    assert (
        np.abs(terms.residual - 20 * np.tanh((terms.log_odds - intercept) / 2)).max()
        < 0.05
    )
    assert model.weights.count() == len(terms) + 1


def test_unseen_sensors_with_same_context_get_same_score_in_single_scan(
    spark, sample_dir
):
    sensor_ids = [f"new {i}" for i in range(200)]
    readings_df, read_counter = with_read_counter(
        make_df(spark, "readings", map(reading, sensor_ids))
    )
    examples_df = build_labelled_examples(
        readings_df,
        make_df(
            spark, "max_velocities", [(sensor_id, "80") for sensor_id in sensor_ids]
        ),
    )
    scored_rows = with_jam_probability(
        examples_df, train_jam_model(load_examples(spark, sample_dir))
    ).collect()
    assert len({row.jam_probability for row in scored_rows}) == 1 and len(
        scored_rows
    ) == read_counter.value == len(sensor_ids)


def test_velocity_prediction_is_robust_to_extreme_outlier(spark, tmp_path):
    readings = [
        *[reading(velocity="60")] * 500,
        reading(velocity="1e300"),
        reading(ts="2014-03-03 08:15:00"),
    ]
    [row] = predict_velocity(
        spark, write_tables(tmp_path, readings=readings, max_velocities=[("182", "80")])
    ).collect()
    assert row.predicted_velocity == pytest.approx(60, abs=1)


def test_velocity_prediction_beats_training_mean_baseline(spark, larger_dir):
    train_df = filter_positive_speeds(load_examples(spark, larger_dir)).where(
        F.year("measured_at") < 2014
    )
    train_mean = train_df.agg(F.avg("speed")).first()[0]
    predictions_pdf = predict_velocity(spark, larger_dir).toPandas()
    assert np.linalg.norm(
        predictions_pdf.velocity - predictions_pdf.predicted_velocity
    ) <= 0.75 * np.linalg.norm(predictions_pdf.velocity - train_mean)


@pytest.mark.parametrize("predict", [predict_jam, predict_velocity])
@pytest.mark.parametrize(
    "history",
    [[], [reading(), reading(velocity="70"), reading(ts="2013-01-01 01:00:00")]],
)
def test_unseen_sensors_are_scored_without_holdout_leakage(
    spark, tmp_path_factory, predict, history
):
    def predict_by_sensor(velocity):
        known_reading = reading(ts="2014-01-01 00:00:00", velocity=velocity)
        unseen_reading = {
            **known_reading,
            "sensor_id": "700",
            "rainfall": None,
            "latitude": "1e999",
            "longitude": "NaN",
        }
        top_speeds = [("182", "80"), ("700", "1e308")]
        tables_dir = tmp_path_factory.mktemp("tables")
        predictions_df = predict(
            spark,
            write_tables(
                tables_dir,
                readings=[*history, known_reading, unseen_reading],
                max_velocities=top_speeds,
            ),
        )
        return {row.sensor_id: row[-1] for row in predictions_df.collect()}

    low_speed_predictions = predict_by_sensor("5")
    assert (
        sorted(low_speed_predictions) == ["182", "700"]
        and np.isfinite(list(low_speed_predictions.values())).all()
    )
    assert predict_by_sensor("75") == pytest.approx(low_speed_predictions)


def test_forecast_beats_persistence_baseline(spark, larger_dir):
    forecast_pdf = forecast_jam(spark, larger_dir).toPandas()
    assert forecast_pdf.jam_probability.between(0, 1).all()
    assert (
        (forecast_pdf.jam_later - forecast_pdf.jam_probability) ** 2
    ).mean() <= 0.75 * (forecast_pdf.jam_later != forecast_pdf.jam_now).mean()


def test_forecast_examples_match_brute_force(spark, awkward_dir):
    jam_by_interval = {}
    for row in load_examples(spark, awkward_dir).collect():
        interval_key = row.sensor_id, row.measured_at - (
            row.measured_at - NEW_YEAR
        ) % timedelta(minutes=15)
        jam_by_interval[interval_key] = (
            jam_by_interval.get(interval_key, False) or row.jam
        )
    expected = [
        (sensor_id, start, jam_now, jam_by_interval[horizon_key])
        for (sensor_id, start), jam_now in jam_by_interval.items()
        if start >= NEW_YEAR
        and (horizon_key := (sensor_id, start + timedelta(minutes=30)))
        in jam_by_interval
    ]
    assert_same_rows(forecast_jam(spark, awkward_dir).drop("jam_probability"), expected)


def test_forecast_does_not_leak_data_from_later_intervals(spark, awkward_dir):
    readings_df, top_speeds_df = load_inputs(spark, awkward_dir)
    slowed_future_velocity = F.when(
        F.col("ts") >= "2014-01-01 00:15:00",
        F.regexp_replace("velocity", r"^[0-9.]*[0-9]$", "1"),
    )

    def forecast_first_interval(df):
        forecasts = train_and_forecast(
            build_labelled_examples(df, top_speeds_df), NEW_YEAR
        ).collect()
        return {
            row.sensor_id: row.jam_probability
            for row in forecasts
            if row.quarter_start == NEW_YEAR
        }

    perturbed_forecast = forecast_first_interval(
        readings_df.withColumn(
            "velocity", F.coalesce(slowed_future_velocity, "velocity")
        )
    )
    assert perturbed_forecast and perturbed_forecast == pytest.approx(
        forecast_first_interval(readings_df)
    )


@pytest.mark.parametrize("top_speed", ["80", "20"])
def test_only_unexplained_slowdown_is_an_incident_regardless_of_jam_label(
    spark, tmp_path, top_speed
):
    # Eight weeks of synthetic data with a daily rush hour, slow traffic in rain, a stuck sensor and one accident.
    rng = random.Random(8)
    start = datetime(2012, 4, 2)
    readings = []
    accident_start = start + timedelta(days=17, hours=14)
    for step in range(56 * 288):
        ts = start + timedelta(minutes=5 * step)
        is_raining = (ts - start).days % 5 == 0 and ts.hour in (11, 20)
        is_accident = accident_start <= ts <= accident_start + timedelta(minutes=40)
        speed = (
            15 if is_accident else 25 if is_raining or ts.hour == 8 else 70
        ) + rng.uniform(-3, 3)
        is_stuck = (ts - start).days == 31 and ts.hour == 16
        readings.append(
            reading(
                ts=str(ts),
                velocity="12" if is_stuck else f"{speed:.1f}",
                rainfall=str(int(is_raining)),
            )
        )
    data_dir = write_tables(
        tmp_path, readings=readings, max_velocities=[("182", top_speed)]
    )
    [incident] = detect_traffic_incidents(spark, data_dir).collect()
    assert (incident.first_ts, incident.n_times) == (accident_start, 9)
    assert incident.mean_velocity < 20 < 60 < incident.expected_velocity


def test_tuning_saves_best_classifier(spark, larger_dir, tmp_path):
    report = tune_jam_classifier(spark, larger_dir, target=str(tmp_path)).collect()
    [best] = [row for row in report if row.is_best]
    assert (
        len({row.family for row in report}) >= 3
        and len({row.features for row in report}) >= 3
    )
    assert best.validation_auc == max(row.validation_auc for row in report) >= 0.8
    assert json.loads((tmp_path / "features.json").read_text()) == best.features.split(
        ";"
    )
    model = EffectModel.load(spark, f"{tmp_path}/model")
    assert (
        area_under_roc(with_jam_probability(load_examples(spark, larger_dir), model))
        >= best.validation_auc
    )


def test_random_forest_scores_in_session_with_observed_metrics(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    forest = next(
        candidate
        for candidate in default_candidates()
        if candidate.family == "random_forest"
    )
    parity = (F.col("id") % 2).cast("double")
    train_df = session.range(40).withColumns(
        dict.fromkeys((*forest.features, "target"), parity) | {"weight": F.lit(1)}
    )
    scored_df = forest.fit(train_df).with_probability(train_df)
    assert_same_rows(
        scored_df.select("target", F.round("probability")).distinct(),
        [(0.0, 0.0), (1.0, 1.0)],
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in discover_jobs().items()
        if not get_job_sql(job) and job is not run_jobs_with_settings
    ],
)
def test_jobs_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert discover_jobs()[name](spark, empty_dir).collect() == []
