"""Test the approximate, sketch-based reports against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jamline.operators.readings import filter_sensor_series, with_speed
from jamline.reports.traffic import estimate_coverage, estimate_speed_percentiles
from jamline.sources.tables import load_table
from tests.compare import assert_same_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "dense"])
def readings(spark, request):
    if request.param != "dense":
        return load_table(spark, request.getfixturevalue(request.param), "readings")
    # Generate enough synthetic readings to force the sketches to discard values.
    return spark.range(90_000, numPartitions=5).select(
        F.when(F.col("id") % 3 == 0, 413)
        .otherwise(F.col("id") % 997)
        .cast("string")
        .alias("sensor_id"),
        F.expr(
            "CAST(TIMESTAMP_NTZ '2012-12-01 00:00:00' + id * INTERVAL 1 MINUTE AS string)"
        ).alias("ts"),
        (F.col("id") * 7919 % 100_003 / 1000).cast("string").alias("velocity"),
    )


def test_percentiles_are_observed_speeds_within_rank_tolerance(readings):
    speeds = defaultdict(list)
    for sensor_id, speed in (
        with_speed(filter_sensor_series(readings))
        .select("sensor_id", "speed")
        .collect()
    ):
        if 0 < speed < float("inf"):
            speeds[sensor_id].append(speed)
    estimates = estimate_speed_percentiles(readings).collect()
    assert {row.sensor_id: row.n_readings for row in estimates} == {
        key: len(values) for key, values in speeds.items()
    }
    for row in estimates:
        sorted_speeds = sorted(speeds[row.sensor_id])
        for quantile, estimate in ((0.15, row.p15), (0.5, row.p50), (0.85, row.p85)):
            lower_rank = bisect_left(sorted_speeds, estimate)
            upper_rank = bisect_right(sorted_speeds, estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.01) * len(
                sorted_speeds
            ) and upper_rank >= (quantile - 0.01) * len(sorted_speeds)


def test_coverage_is_within_tolerance_at_every_rollup_level(readings):
    groups = defaultdict(list)
    for sensor_id, timestamp in (
        filter_sensor_series(readings).select("sensor_id", "measured_at").collect()
    ):
        for key in ((timestamp.year, timestamp.month), (timestamp.year, 0), (0, 0)):
            groups[key].append((sensor_id, timestamp.date(), timestamp.hour))
    estimates = estimate_coverage(readings).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(records)) for key, records in groups.items()
    )
    for row in estimates:
        sensor_hours = set(groups[row.year, row.month])
        assert row.approx_sensors == len(
            {sensor_id for sensor_id, _, _ in sensor_hours}
        )
        assert row.approx_sensor_hours == pytest.approx(len(sensor_hours), rel=0.03)


def test_coverage_ignores_row_order_and_duplicates(readings):
    baseline_df = estimate_coverage(readings.coalesce(1)).drop("n_readings")
    duplicated_df = estimate_coverage(readings.union(readings).repartition(7)).drop(
        "n_readings"
    )
    assert_same_rows(duplicated_df, baseline_df.collect())
