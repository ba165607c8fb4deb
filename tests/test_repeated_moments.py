"""Tests for finding duplicate (sensor, timestamp) keys without buffering unique readings. The data is synthetic."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from jamline.reports.quality import find_duplicate_timestamps
from tests.compare import assert_same_rows
from tests.scans import logged_tasks, filter_sort_tasks
from tests.tables import make_df, reading

READING_TIME = datetime(2012, 3, 5, 8, 15)
READINGS_TO_DUPLICATE = [
    reading(),
    reading(None),
    reading(ts=None),
    reading(ts="no sync"),
    reading("", velocity=None),
]
EDGE_CASE_READINGS = [
    *READINGS_TO_DUPLICATE,
    *READINGS_TO_DUPLICATE,
    reading(rainfall=None),
    reading(rainfall=""),
    reading(velocity="31"),
    reading("0182"),
]
EXPECTED_DUPLICATES = [
    ("182", READING_TIME, 5, 4, 30.0, 31.0),
    ("", READING_TIME, 2, 1, None, None),
]


def generate_readings(spark, n_rows, n_partitions, **overrides):
    defaults = {name: F.lit(value) for name, value in reading().items()}
    return spark.range(n_rows, numPartitions=n_partitions).withColumns(
        defaults | overrides
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_handles_edge_cases_without_sorting_or_changing_session_config(
    spark, tmp_path, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    with logged_tasks(session, tmp_path) as tasks:
        assert_same_rows(
            find_duplicate_timestamps(make_df(session, "readings", EDGE_CASE_READINGS)),
            EXPECTED_DUPLICATES,
        )
    assert not filter_sort_tasks(tasks)
    for conf_key in (
        "shuffle.partitions",
        "files.maxPartitionBytes",
        "adaptive.advisoryPartitionSizeInBytes",
    ):
        assert session.conf.get(f"spark.sql.{conf_key}") == spark.conf.get(
            f"spark.sql.{conf_key}"
        )


def test_hash_collisions_do_not_merge_distinct_keys(spark):
    with patch.object(F, "xxhash64", return_value=F.lit(7)):
        assert_same_rows(
            find_duplicate_timestamps(make_df(spark, "readings", EDGE_CASE_READINGS)),
            EXPECTED_DUPLICATES,
        )


def test_peak_memory_is_independent_of_unique_reading_size(spark, tmp_path_factory):
    def measure_peak_memory(n_repeats):
        id_str = F.col("id").cast("string")
        readings_df = generate_readings(
            spark, 50_000, 1, sensor_id=id_str, rainfall=F.repeat(id_str, n_repeats)
        )
        with logged_tasks(spark, tmp_path_factory.mktemp("log")) as tasks:
            duplicates_df = find_duplicate_timestamps(
                readings_df.union(readings_df.filter("id = 182"))
            )
            assert_same_rows(duplicates_df, [("182", READING_TIME, 2, 1, 30.0, 30.0)])
        return max(task["Task Metrics"]["Peak Execution Memory"] for task in tasks)

    assert measure_peak_memory(800) < 1.2 * measure_peak_memory(1)


def test_skewed_timestamp_is_not_shuffled_to_single_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "jamline.reports.quality._GROUPING_TASK_SIZE", "8k", raising=False
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    readings_df = generate_readings(
        session, 40_000, 8, velocity=(F.col("id") % 30_000).cast("string")
    )
    with logged_tasks(session, tmp_path) as tasks:
        assert_same_rows(
            find_duplicate_timestamps(readings_df),
            [("182", READING_TIME, 40_000, 30_000, 0.0, 29_999.0)],
        )
    assert (
        max(
            task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            for task in tasks
        )
        < 20_000
    )
