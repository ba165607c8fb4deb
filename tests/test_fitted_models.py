"""Test models with a defined optimum against simple in-memory reference solvers run on the full dataset."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from jamline.functions.features import TIME_AND_WEATHER
from jamline.models.calibration import suggest_jam_factors
from jamline.models.clusters import cluster_profiles, cluster_sensor_profiles
from jamline.models.convergence import NotConvergedError
from jamline.models.linear import (
    fit_jam_logistic,
    fit_jam_svm,
    train_balanced_svm,
    train_logistic,
)
from jamline.models.per_sensor import fit_sensor_models
from jamline.models.prediction import predict_jam
from jamline.operators.examples import load_examples
from jamline.plans.training_tables import labelled_feature_table
from jamline.statements import get_job_sql
from tests.compare import assert_same_rows, run_sql
from tests.tables import reading, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_examples_with_sql(data_dir) -> pd.DataFrame:
    examples = run_sql(get_job_sql(labelled_feature_table), data_dir).to_pandas()
    return examples.fillna({"rainfall": 0, "temperature": 0}).assign(
        intercept=1.0, sign=2 * examples.label - 1
    )


def ridge_penalty(weights):
    return 0.005 * weights[:-1] @ weights[:-1]


def logistic_objective(signed_features, weights):
    return np.logaddexp(0, -signed_features @ weights).mean() + ridge_penalty(weights)


def minimise_softplus(
    signed_features, sample_weights, offset=0.0, sharpness=1.0, initial_weights=None
):
    """Minimise a weighted sum of softplus(offset - margin) plus the ridge penalty using damped Newton steps."""

    def objective(weights):
        return sample_weights @ np.logaddexp(
            0, sharpness * (offset - signed_features @ weights)
        ) / sharpness + ridge_penalty(weights)

    penalty = np.r_[np.full(signed_features.shape[1] - 1, 0.01), 1e-12]
    weights = np.zeros(len(penalty)) if initial_weights is None else initial_weights
    for _ in range(200):
        slope = np.exp(
            -np.logaddexp(0, sharpness * (signed_features @ weights - offset))
        )
        hessian = signed_features.T * (
            sample_weights * slope * (1 - slope) * sharpness
        ) @ signed_features + np.diag(penalty)
        step = np.linalg.solve(
            hessian, penalty * weights - (sample_weights * slope) @ signed_features
        )
        candidate = min(
            (weights - step / 4**n_backtracks for n_backtracks in range(12)),
            key=objective,
        )
        if objective(candidate) >= objective(weights):
            break
        weights = candidate
    return weights


def min_logistic_objective(signed_features):
    return logistic_objective(
        signed_features,
        minimise_softplus(
            signed_features, np.full(len(signed_features), 1 / len(signed_features))
        ),
    )


def test_logistic_model_reaches_optimum_and_is_saved(spark, data_dir, tmp_path):
    examples = load_examples_with_sql(data_dir)
    terms = [*TIME_AND_WEATHER, "intercept"]
    signed_features = examples[terms].mul(examples.sign, axis=0).to_numpy()
    model = (
        fit_jam_logistic(spark, data_dir, target=str(tmp_path))
        .toPandas()
        .set_index("term")
        .loc[terms]
    )
    assert set(model.n_examples) == {len(examples)}
    assert logistic_objective(
        signed_features, model.weight.to_numpy()
    ) <= 1.0001 * min_logistic_objective(signed_features)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/model").select("term", "weight"),
        model.weight.items(),
    )


def with_sentinel_rainfall(examples, sentinel, labels):
    """Set rainfall to the sentinel in the first example of each given label, in place, and return the examples."""
    for label in labels:
        examples.loc[(examples.label == label).idxmax(), "rainfall"] = sentinel
    return examples


@pytest.mark.parametrize(
    ("stand_in", "labels"),
    [
        (1e12, [0]),
        (1e12, [1]),
        (3.4e38, [0]),
        (3.4e38, [1]),
        (3.4e38, [0, 1]),
        (1e300, [0]),
    ],
)
def test_logistic_fit_converges_with_sentinel_values(
    spark, sample_dir, tmp_path, stand_in, labels
):
    examples = with_sentinel_rainfall(
        load_examples_with_sql(sample_dir), stand_in, labels
    )
    terms = [*TIME_AND_WEATHER, "intercept"]
    train_df = spark.createDataFrame(examples[["label", *TIME_AND_WEATHER]])
    weights = (
        train_logistic(train_df, TIME_AND_WEATHER, f"{tmp_path}/model")
        .toPandas()
        .set_index("term")
        .weight[terms]
    )
    signed_features = examples[terms].mul(examples.sign, axis=0).to_numpy()
    # The optimum either classifies the sentinel rows with near-zero loss or gives rainfall zero weight.
    sample_weights = np.full(len(signed_features), 1 / len(signed_features))
    inlier_mask = (examples.rainfall < stand_in).to_numpy()
    without_rainfall = signed_features * [term != "rainfall" for term in terms]
    candidates = [
        minimise_softplus(signed_features[inlier_mask], sample_weights[inlier_mask]),
        minimise_softplus(without_rainfall, sample_weights),
    ]
    min_loss = min(
        logistic_objective(signed_features, candidate) for candidate in candidates
    )
    assert (
        logistic_objective(signed_features, weights.to_numpy()) <= 1.000001 * min_loss
    )


@pytest.mark.parametrize(
    ("job", "limit"),
    [
        (fit_jam_logistic, "newton._MAX_PASSES"),
        (fit_jam_svm, "newton._MAX_PASSES"),
        (fit_sensor_models, "per_sensor._MAX_STEPS"),
        (cluster_sensor_profiles, "clusters._MAX_ITERATIONS"),
        (predict_jam, "effects._MAX_ITERATIONS"),
    ],
)
def test_fit_raises_when_not_converged(spark, sample_dir, monkeypatch, job, limit):
    monkeypatch.setattr(f"jamline.models.{limit}", 1)
    with pytest.raises(
        (NotConvergedError, PythonException), match="still (moving|falling)"
    ):
        job(spark, sample_dir)


def assert_optimal_svm(examples, model_df):
    terms = [*TIME_AND_WEATHER, "intercept"]
    signed_features = examples[terms].mul(examples.sign, axis=0).to_numpy()
    sample_weights = 0.5 / examples.groupby("label").label.transform("size").to_numpy()

    def objective(weights):
        return sample_weights @ np.maximum(
            0, 1 - signed_features @ weights
        ) + ridge_penalty(weights)

    actual_loss = objective(
        model_df.toPandas().set_index("term").weight[terms].to_numpy()
    )
    for reference_features in (signed_features, signed_features.clip(-100, 100)):
        reference_weights = None
        for sharpness in (1, 10, 100, 1000):
            reference_weights = minimise_softplus(
                reference_features, sample_weights, 1.0, sharpness, reference_weights
            )
        assert actual_loss <= 1.002 * objective(reference_weights)


def test_balanced_svm_reaches_optimum_and_is_saved(spark, data_dir, tmp_path):
    model_df = fit_jam_svm(spark, data_dir, target=str(tmp_path))
    assert_optimal_svm(load_examples_with_sql(data_dir), model_df)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/model"), model_df.collect())


@pytest.mark.parametrize(
    ("stand_in", "labels"),
    [(9999.0, [0]), (9999.0, [1]), (3.4e38, [0]), (3.4e38, [1]), (3.4e38, [0, 1])],
)
def test_svm_converges_with_sentinel_values(
    spark, sample_dir, tmp_path, stand_in, labels
):
    examples = with_sentinel_rainfall(
        load_examples_with_sql(sample_dir), stand_in, labels
    )
    train_df = spark.createDataFrame(examples[["label", *TIME_AND_WEATHER]])
    assert_optimal_svm(
        examples, train_balanced_svm(train_df, TIME_AND_WEATHER, f"{tmp_path}/model")
    )


def test_svm_finds_maximum_margin_between_two_points(spark, tmp_path):
    train_df = spark.createDataFrame(
        [(0, 1.0), (1, 3.0), (1, 3.0)], "label int, x double"
    )
    weights = {
        row.term: row.weight
        for row in train_balanced_svm(train_df, ["x"], f"{tmp_path}/model").collect()
    }
    assert weights == pytest.approx({"x": 1, "intercept": -2}, abs=0.01)


@pytest.mark.parametrize("fit", [fit_jam_logistic, fit_jam_svm, fit_sensor_models])
def test_single_class_input_produces_no_model(spark, tmp_path, fit):
    data_dir = write_tables(
        tmp_path, readings=[reading()] * 60, max_velocities=[("182", "80")]
    )
    assert fit(spark, data_dir).collect() == []


def assert_optimal_sensor_models(spark, data_dir):
    models = {
        row.sensor_id: row for row in fit_sensor_models(spark, data_dir).collect()
    }
    sensor_groups = load_examples_with_sql(data_dir).groupby("sensor_id")
    assert models and set(models) == {
        key
        for key, group in sensor_groups
        if len(group) >= 50 and group.label.nunique() == 2
    }
    for sensor_id, model in models.items():
        group = sensor_groups.get_group(sensor_id)
        indicators = [
            *(group.period == period for period in (1, 2, 3, 4)),
            group.weekday > 5,
            group.rainfall > 0,
        ]
        signed_features = (
            np.column_stack([*indicators, group.temperature < 0, group.intercept])
            * group.sign.to_numpy()[:, None]
        )
        assert (model.n_examples, model.n_jams) == (
            len(group),
            (group.label == 0).sum(),
        )
        actual_loss = logistic_objective(
            signed_features, np.array([*model.weights, model.intercept])
        )
        assert actual_loss == pytest.approx(
            min_logistic_objective(signed_features), rel=1e-8
        )


def test_every_sensor_model_reaches_optimum(spark, data_dir):
    assert_optimal_sensor_models(spark, data_dir)


def test_sensor_model_handles_single_perfectly_separable_jam(spark, tmp_path):
    readings = [reading(velocity="70")] * 5000 + [reading(rainfall="3")]
    assert_optimal_sensor_models(
        spark, write_tables(tmp_path, readings=readings, max_velocities=[("182", "80")])
    )


def reference_two_means(examples_df):
    """Run Lloyd's algorithm (k=2) on each sensor's unbinned speed ratios."""
    speeds = (
        examples_df.select("sensor_id", "speed", "top_speed")
        .toPandas()
        .query("0 < speed <= top_speed < inf")
    )
    for sensor_id, group in speeds.groupby("sensor_id"):
        ratios = (group.speed / group.top_speed).to_numpy()
        slow_centroid = 0.25
        fast_centroid = 0.75
        is_slow = None
        while not np.array_equal(
            is_slow, is_slow := ratios < (slow_centroid + fast_centroid) / 2
        ):
            slow_centroid = (
                float(ratios[is_slow].mean()) if is_slow.any() else slow_centroid
            )
            fast_centroid = (
                float(ratios[~is_slow].mean()) if not is_slow.all() else fast_centroid
            )
        if len(ratios) >= 50:
            yield sensor_id, len(ratios), int(
                is_slow.sum()
            ), slow_centroid, fast_centroid, (slow_centroid + fast_centroid) / 2


def test_calibration_matches_reference_two_means(spark, data_dir):
    examples_df = load_examples(spark, data_dir)
    assert_same_rows(suggest_jam_factors(examples_df), reference_two_means(examples_df))


def test_calibration_is_exact_when_midpoints_fall_inside_bins(spark):
    rng = np.random.default_rng(6)
    speeds = {
        "mixed": np.r_[rng.normal(40, 10, 100), rng.normal(80, 8, 200)],
        "always free": rng.uniform(90, 100, 80),
        "always slow": rng.uniform(1, 20, 80),
        "too few": rng.uniform(1, 100, 49),
    }
    rows = [
        (sensor_id, float(speed), 100.0)
        for sensor_id, values in speeds.items()
        for speed in values
    ]
    examples_df = spark.createDataFrame(
        rows, "sensor_id string, speed double, top_speed double"
    )
    assert_same_rows(
        suggest_jam_factors(examples_df, n_bins=8), reference_two_means(examples_df)
    )


def test_every_sensor_is_assigned_to_nearest_centroid(spark, data_dir):
    result = (
        cluster_sensor_profiles(spark, data_dir).toPandas().sort_values("sensor_id")
    )
    examples = (
        load_examples_with_sql(data_dir)
        .groupby("sensor_id")
        .filter(lambda group: len(group) >= 50)
    )
    expected = [
        1
        - group.groupby("hour")
        .label.mean()
        .reindex(range(24), fill_value=group.label.mean())
        for _, group in examples.groupby("sensor_id")
    ]
    profiles = np.stack(result.profile)
    np.testing.assert_allclose(profiles, expected, atol=1e-12)
    assert list(result.cluster_id.unique()) == [1, 2, 3, 4]
    centroids = np.array(
        [
            profiles[result.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in (1, 2, 3, 4)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-9)
    assert list(distances.argmin(axis=1) + 1) == list(result.cluster_id)


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark):
    rows = [("b", [0.0, 1.0]), ("a", [0.5, 0.5]), ("c", [0.5, 0.5])]
    clustered_df = cluster_profiles(
        spark.createDataFrame(rows, "sensor_id string, profile array<double>")
    )
    assert_same_rows(
        clustered_df.drop("profile"), [("a", 1, 0.0), ("b", 2, 0.0), ("c", 1, 0.0)]
    )
