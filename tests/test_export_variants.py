"""Test the files written by the export variants, in addition to the rows they return. All readings are synthetic."""

import pytest
from pyspark.sql import functions as F

from jamline.operators.examples import build_training_lines
from jamline.plans.accounting import (
    ExportMetrics,
    LossThresholdExceededError,
    export_with_metrics,
)
from jamline.plans.per_sensor import export_by_sensor, read_by_sensor
from jamline.plans.rejects import export_and_quarantine, export_valid_files
from jamline.plans.requests import process_export_requests
from jamline.settings import ExportSettings
from jamline.sources.tables import load_inputs, load_table
from jamline.sources.training_text import read_lines
from tests.compare import assert_same_rows, column
from tests.scans import with_read_counter, logged_tasks, filter_sort_tasks
from tests.tables import EDGE_CASE_IDS, make_df, reading, write_tables

HOUR_ONLY_SETTINGS = ExportSettings(features=["hour"])


def test_each_valid_request_matches_standalone_export(spark, awkward_dir, tmp_path):
    inputs = load_inputs(spark, awkward_dir)
    requests_df = load_table(spark, awkward_dir, "export_requests")
    results_df = process_export_requests(requests_df, *inputs, str(tmp_path / "out"))
    valid_requests = requests_df.join(
        results_df.filter("status = 'ok'"), "request_id", "left_semi"
    ).collect()
    partition_dirs = {path.name for path in (tmp_path / "out").glob("request_id=*")}
    assert partition_dirs == {
        f"request_id={request.request_id}" for request in valid_requests
    }
    for request_id, *parameters in valid_requests:
        expected_df = build_training_lines(*inputs, ExportSettings.parse(*parameters))
        assert column(
            read_lines(spark, f"{tmp_path}/out/request_id={request_id}"), "line"
        ) == column(expected_df, "line")


def test_request_queue_supports_label_only_export(spark, tmp_path):
    inputs = make_df(spark, "readings", [reading()]), make_df(
        spark, "max_velocities", [("182", "80")]
    )
    requests_df = make_df(spark, "export_requests", [(7, "0.5", ";", None, None)])
    assert_same_rows(
        process_export_requests(requests_df, *inputs, str(tmp_path / "out")),
        [(7, "ok", 0, 1, 1)],
    )


def test_request_queue_writes_output_without_sorting(spark, awkward_dir, tmp_path):
    requests_df = load_table(spark, awkward_dir, "export_requests")
    with logged_tasks(spark, tmp_path) as tasks:
        process_export_requests(
            requests_df, *load_inputs(spark, awkward_dir), str(tmp_path / "out")
        )
    write_tasks = [
        task
        for task in tasks
        if task["Task Metrics"]["Output Metrics"]["Records Written"]
    ]
    assert write_tasks and not filter_sort_tasks(write_tasks)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("n_requests", [2, 70])
def test_short_and_long_queues_keep_duplicates_and_skip_nulls(
    spark, tmp_path, n_requests
):
    rows = [
        reading(),
        reading(),
        reading(velocity="70"),
        reading(None),
        reading(ts=None),
        reading(velocity=""),
    ]
    inputs = make_df(spark, "readings", rows).coalesce(1), make_df(
        spark, "max_velocities", [("182", "80"), (None, "80")]
    )
    requests_df = make_df(
        spark,
        "export_requests",
        [(i, "0.5", "hour", None, None) for i in range(n_requests)],
    )
    results_df = process_export_requests(requests_df, *inputs, str(tmp_path / "out"))
    assert_same_rows(results_df, [(i, "ok", 1, 3, 2) for i in range(n_requests)])


def test_every_reading_is_exported_quarantined_or_outside_window(spark, tmp_path):
    rows = [
        reading(),
        reading("700"),
        reading("999"),
        reading("999", ts="2020-01-01 00:00:00"),
        reading(ts="x"),
    ]
    top_speeds_df = make_df(
        spark,
        "max_velocities",
        [("182", "80"), ("182", "n/a"), ("700", ""), ("700", None)],
    )
    readings_df, read_counter = with_read_counter(make_df(spark, "readings", rows))
    quarantine_df = export_and_quarantine(
        readings_df, top_speeds_df, HOUR_ONLY_SETTINGS, str(tmp_path)
    )
    assert read_counter.value == len(rows)
    assert column(quarantine_df, "reason") == ["bad_maximum", "bad_ts", "no_maximum"]
    assert column(read_lines(spark, f"{tmp_path}/lines"), "line") == ["0 1:8"]


def test_export_with_metrics_scans_once_and_publishes_nothing_on_failure(
    spark, tmp_path
):
    rows = [
        reading(),
        reading(velocity="NaN"),
        reading("700"),
        reading("9", "2020-01-01 00:00:00"),
        reading(ts="x"),
    ]
    top_speeds_df = make_df(
        spark,
        "max_velocities",
        [("182", "80"), ("182", "50"), ("182", "n/a"), ("700", "")],
    )
    readings_df, read_counter = with_read_counter(
        make_df(spark, "readings", [*rows, reading("9", velocity="")])
    )
    assert export_with_metrics(
        readings_df, top_speeds_df, HOUR_ONLY_SETTINGS, f"{tmp_path}/ok", 0.5
    ) == ExportMetrics(6, 1, 1, 1, 1, 2, 4)
    assert read_counter.value == 6
    with pytest.raises(LossThresholdExceededError) as exc_info:
        export_with_metrics(
            readings_df, top_speeds_df, HOUR_ONLY_SETTINGS, f"{tmp_path}/failed", 0.49
        )
    assert (
        exc_info.value.account == ExportMetrics(6, 1, 1, 1, 1, 2, 0)
        and not (tmp_path / "failed").exists()
    )
    assert column(
        spark.read.text(str(tmp_path), recursiveFileLookup=True), "value"
    ) == ["0 1:8", *["1 1:8"] * 3]


def test_failed_file_publishes_nothing_and_reports_first_invalid_line(spark, tmp_path):
    valid_line = "182,2012-03-05 08:15:00,1,30"
    invalid_line = "182,2012-03-05 09:15:00,1,fast"
    uploads_df = make_df(
        spark,
        "reading_lines",
        [
            (1, 1, valid_line),
            (2, 1, valid_line),
            (2, 3, "junk"),
            (2, 2, invalid_line),
            (3, 1, " "),
        ],
    )
    report_df = export_valid_files(
        uploads_df,
        make_df(spark, "max_velocities", [("182", "80")]),
        HOUR_ONLY_SETTINGS,
        str(tmp_path),
    )
    assert_same_rows(
        report_df,
        [
            (1, "written", 1, 0, 1, 1),
            (2, "failed", 3, 2, 0, 0),
            (3, "written", 0, 0, 0, 0),
        ],
    )
    assert column(read_lines(spark, f"{tmp_path}/lines"), "line") == ["0 1:8"]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/origins"), [(1, 1, "0 1:8")])
    failed_df = spark.read.parquet(f"{tmp_path}/files").filter("status = 'failed'")
    assert_same_rows(
        failed_df.select("file_id", "first_offender.*"),
        [(2, 2, "bad_velocity", invalid_line)],
    )


def test_distinct_sensor_ids_get_separate_partition_directories(spark, tmp_path):
    ids = [
        "413",
        *(sensor_id for sensor_id in EDGE_CASE_IDS if sensor_id is not None),
        "..",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    inputs = make_df(spark, "readings", map(reading, ids)), make_df(
        spark, "max_velocities", [(sensor_id, "80") for sensor_id in ids]
    )
    export_by_sensor(*inputs, HOUR_ONLY_SETTINGS, f"{tmp_path}/out")
    assert_same_rows(
        read_by_sensor(spark, f"{tmp_path}/out"),
        [(sensor_id, "0 1:8") for sensor_id in ids],
    )
    partition_dirs = {
        path.name for path in (tmp_path / "out" / "lines").glob("sensor=*")
    }
    assert (
        len(partition_dirs) == len(ids)
        and {"sensor=413", "sensor=0413"} <= partition_dirs
    )
    with pytest.raises(FileExistsError):
        export_by_sensor(*inputs, HOUR_ONLY_SETTINGS, f"{tmp_path}/out")


def test_skewed_sensor_is_split_across_files_even_with_duplicate_readings(
    spark, tmp_path
):
    sensor_id_col = (
        F.when(F.col("id") % 2 == 0, 413).otherwise(F.col("id") % 200).cast("string")
    )
    columns = {
        "sensor_id": sensor_id_col,
        "ts": F.lit("2012-03-05 08:15:00"),
        "velocity": F.lit("30"),
    }
    top_speeds_df = make_df(spark, "max_velocities", [("413", "80"), ("7", "80")])
    readings_df = spark.range(20_000, numPartitions=16).withColumns(columns)
    export_by_sensor(readings_df, top_speeds_df, HOUR_ONLY_SETTINGS, f"{tmp_path}/out")
    files = {
        sensor_id: list((tmp_path / f"out/lines/sensor={sensor_id}").glob("part-*"))
        for sensor_id in ("413", "7")
    }
    assert len(files["413"]) > len(files["7"]) == 1
    assert sum(len(part.read_text().splitlines()) for part in files["413"]) == 10_000


def test_lines_are_shuffled_once_with_many_unmatched_sensor_ids(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    unmatched_rows = [reading(f"S{i}") for i in range(300)]
    edge_case_rows = [
        reading(None),
        reading(""),
        reading("7"),
        reading("7", ts=None),
        reading("7", velocity=""),
    ]
    top_speeds = [("182", "80"), ("", "80"), ("7", "80"), ("7", "50"), (None, "80")]
    data_dir = write_tables(
        tmp_path,
        readings=[*[reading()] * 5000, *unmatched_rows, *edge_case_rows],
        max_velocities=top_speeds,
    )
    with logged_tasks(session, tmp_path) as tasks:
        export_by_sensor(
            *load_inputs(session, data_dir), HOUR_ONLY_SETTINGS, f"{tmp_path}/out"
        )
    expected = [
        *[("182", "0 1:8")] * 5000,
        ("", "0 1:8"),
        ("7", "0 1:8"),
        ("7", "1 1:8"),
    ]
    assert_same_rows(read_by_sensor(session, f"{tmp_path}/out"), expected)
    assert column(session.read.parquet(f"{tmp_path}/out/sensors"), "n_readings") == [
        *[1] * 302,
        3,
        5000,
    ]
    assert (
        sum(
            task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in tasks
        )
        < 6000
    )
