"""Tests for crash recovery and idempotency of jobs that persist data. The data is synthetic."""

import os
import re
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from jamline.operators.examples import build_training_lines
from jamline.plans.archive import Archive, upsert_readings
from jamline.plans.ingest import TypedReadingsTable, ingest_readings_table
from jamline.plans.monthly import MonthlyExport
from jamline.plans.top_speeds import derive_max_velocities, relabel_after_revisions
from jamline.plans.yearly import YearlyExport
from jamline.settings import ExportSettings
from jamline.sources.csv_files import read_top_speeds
from jamline.sources.scratch import write_table
from jamline.sources.tables import (
    READING_FIELDS,
    TOP_SPEED_SCHEMA,
    load_inputs,
    load_table,
)
from jamline.sources.versioned import VersionedTable
from jamline.statements import get_job_sql
from tests.compare import assert_same_rows, assert_same_table, column, run_sql
from tests.scans import with_read_counter, unreadable
from tests.stops import get_file_mtimes, stopped_before_publishing
from tests.tables import make_df, reading, make_report, write_tables


def test_yearly_export_resumes_after_crash_and_overwrites_uncommitted_year(
    spark, awkward_dir, tmp_path
):
    readings_df, top_speeds_df = load_inputs(spark, awkward_dir)
    with stopped_before_publishing("2012.json"):
        YearlyExport(spark, str(tmp_path)).run(readings_df, top_speeds_df)
    committed_mtimes = get_file_mtimes(tmp_path / "year=2010")
    uncommitted_mtimes = get_file_mtimes(tmp_path / "year=2012")

    resumed_export = YearlyExport(spark, str(tmp_path))
    assert max(column(resumed_export.lines(), "year")) < 2012
    counted_df, read_counter = with_read_counter(readings_df)
    assert resumed_export.run(counted_df, top_speeds_df) == [2012, 2013, 2014]
    assert read_counter.value == readings_df.count()
    assert resumed_export.finished == {
        2009: 1,
        2010: 1,
        2011: 1,
        2012: 2,
        2013: 2,
        2014: 2,
    }
    expected = column(build_training_lines(readings_df, top_speeds_df), "line")
    assert (
        column(resumed_export.lines(), "line")
        == column(spark.read.text(str(tmp_path)), "value")
        == expected
    )
    final_mtimes = get_file_mtimes(tmp_path)
    assert (
        committed_mtimes.items() <= final_mtimes.items()
        and uncommitted_mtimes
        and not uncommitted_mtimes.keys() & final_mtimes.keys()
    )

    assert YearlyExport(spark, str(tmp_path)).run(readings_df, top_speeds_df) == []
    with pytest.raises(ValueError, match="other settings"):
        YearlyExport(spark, str(tmp_path), ExportSettings(jam_factor=0.6))
    assert get_file_mtimes(tmp_path) == final_mtimes


@pytest.mark.parametrize("divided_by", ["year_month", "date"])
def test_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, divided_by
):
    feed_df = load_table(spark, awkward_dir, "reading_feed")
    archive = Archive(spark, str(tmp_path), divided_by)
    archive.store(load_table(spark, awkward_dir, "readings"))
    is_late = F.year("arrived_at") >= 2013
    for batch_df in (
        feed_df.filter(is_late),
        feed_df.filter(~is_late),
        feed_df.filter(~is_late),
    ):
        archive.merge(batch_df)
    expected = run_sql(get_job_sql(upsert_readings), awkward_dir)
    assert_same_table(archive.read().select(*READING_FIELDS, "arrival_id"), expected)


def test_merge_is_atomic_and_leaves_other_partitions_untouched(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.store(
        make_df(
            spark,
            "readings",
            [reading(), reading(), reading(ts="2012-03-06 00:00:00", velocity="44")],
        )
    )
    [next_day_folder] = archive.table.folders(["2012-03-06"])
    correction_df = make_df(
        spark,
        "reading_feed",
        [make_report(1, ts="2012-03-05 08:15:00.0", velocity="70")],
    )
    with stopped_before_publishing(".json"):
        archive.merge(correction_df)

    reopened = Archive(spark, str(tmp_path))
    assert column(reopened.read(), "velocity") == ["30", "30", "44"]
    reopened.merge(correction_df)
    assert column(reopened.read(), "velocity") == ["44", "70"]
    assert reopened.table.folders(["2012-03-06"]) == [next_day_folder]
    mtimes_after_merge = get_file_mtimes(tmp_path)
    reopened.merge(correction_df)
    assert get_file_mtimes(tmp_path) == mtimes_after_merge
    with pytest.raises(FileExistsError):
        reopened.store(make_df(spark, "readings", []))


def test_small_batch_merge_parses_input_once_and_does_not_shuffle_existing_rows(
    spark, tmp_path, capsys
):
    archive = Archive(spark, str(tmp_path))
    archive.store(make_df(spark, "readings", [reading(str(i)) for i in range(500)]))
    batch_df, read_counter = with_read_counter(
        make_df(spark, "reading_feed", [make_report(1)])
    )
    with patch.object(archive.table, "replace") as mock_replace:
        archive.merge(batch_df)
    merged_df, partitions = mock_replace.call_args.args
    merged_df.explain()
    plan = capsys.readouterr().out
    assert (read_counter.value, partitions) == (1, ["2012-03-05"])
    assert re.search(r"BroadcastHashJoin .*LeftAnti", plan)
    [shuffle_subplan] = re.split(r"\bExchange\b", plan)[1:]
    assert "Join" not in shuffle_subplan and shuffle_subplan.count("FileScan") == 1


@pytest.fixture
def no_broadcasts(spark):
    """Return a session with auto-broadcast and AQE coalescing disabled, so even small batches span several tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("rows_per_task", [1, 50, 1000])
def test_large_batch_merge_writes_few_files_per_partition(
    no_broadcasts, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(
        "jamline.plans.archive._ROWS_PER_TASK", rows_per_task, raising=False
    )
    keys = [
        (str(i), f"2012-03-0{day} 08:15:00")
        for day in (1, 2, 3)
        for i in range(20 * day)
    ]
    reports = [
        make_report(i, sensor_id=sensor_id, ts=f"{ts}.0")
        for i, (sensor_id, ts) in enumerate(keys)
    ]
    archive = Archive(no_broadcasts, str(tmp_path))
    archive.store(
        make_df(
            no_broadcasts,
            "readings",
            [reading(sensor_id, ts=ts) for sensor_id, ts in keys],
        )
    )
    archive.merge(make_df(no_broadcasts, "reading_feed", reports[::4]))
    expected = [
        (sensor_id, ts if i % 4 else f"{ts}.0")
        for i, (sensor_id, ts) in enumerate(keys)
    ]
    assert_same_rows(archive.read().select("sensor_id", "ts"), expected)
    assert (
        max(Counter(Path(path).parent for path in archive.read().inputFiles()).values())
        <= 2
    )


def test_large_batch_merge_shuffles_small_partitions_by_date_only(
    no_broadcasts, tmp_path, capsys
):
    archive = Archive(no_broadcasts, str(tmp_path))
    archive.store(
        make_df(no_broadcasts, "readings", [reading(str(i)) for i in range(500)])
    )
    with patch.object(
        archive.table, "replace", lambda df, *_, **metadata: df.explain()
    ):
        archive.merge(make_df(no_broadcasts, "reading_feed", [make_report(1)]))
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == ["date"] * 3


@pytest.mark.parametrize("divided_by", ["year_month", "date"])
def test_large_batch_merge_is_order_independent(
    no_broadcasts, awkward_dir, tmp_path, monkeypatch, divided_by
):
    monkeypatch.setattr("jamline.plans.archive._ROWS_PER_TASK", 20)
    feed_df = load_table(no_broadcasts, awkward_dir, "reading_feed")
    archive = Archive(no_broadcasts, str(tmp_path), divided_by)
    archive.store(load_table(no_broadcasts, awkward_dir, "readings"))
    is_even = F.col("arrival_id") % 2 == 0
    for batch_df in (feed_df.filter(is_even), feed_df.filter(~is_even), feed_df):
        archive = Archive(no_broadcasts, str(tmp_path), divided_by)
        archive.merge(batch_df)
    assert archive.table.version == 3
    expected = run_sql(get_job_sql(upsert_readings), awkward_dir)
    assert_same_table(archive.read().select(*READING_FIELDS, "arrival_id"), expected)


def test_refresh_rewrites_only_affected_months_and_can_empty_a_partition(
    spark, tmp_path
):
    top_speeds_df = make_df(spark, "max_velocities", [("182", "80")])
    ts_by_month = {month: f"2012-{month:02}-05 {month:02}:00:00" for month in (1, 2, 3)}
    monthly_export = MonthlyExport(
        spark, str(tmp_path), ExportSettings(features=["hour"])
    )
    monthly_export.refresh(
        make_df(
            spark,
            "reading_feed",
            [make_report(month, ts=ts) for month, ts in ts_by_month.items()],
        ),
        top_speeds_df,
    )
    january_dir = tmp_path / "lines/year_month=2012-01"
    mtimes_before = get_file_mtimes(january_dir)

    corrections = [
        make_report(4, ts=ts_by_month[2], velocity="n/a"),
        make_report(5, ts=ts_by_month[3], velocity="70"),
    ]
    assert monthly_export.refresh(
        make_df(spark, "reading_feed", corrections), top_speeds_df
    ) == ["2012-02", "2012-03"]
    assert_same_rows(
        monthly_export.folders.read(), [("0 1:1", "2012-01"), ("1 1:3", "2012-03")]
    )
    assert column(spark.read.text(f"{tmp_path}/lines"), "value") == ["0 1:1", "1 1:3"]
    assert get_file_mtimes(january_dir) == mtimes_before

    invalid_reports = [
        make_report(6, sensor_id=None),
        make_report(7, ts="2014-12-31 23:59:59.5"),
        make_report(8, ts="2015-01-01 00:00:00"),
    ]
    assert monthly_export.refresh(
        make_df(spark, "reading_feed", invalid_reports), top_speeds_df
    ) == ["2012-03", "2014-12"]


def test_batch_for_new_months_is_read_once_and_materialized_once(spark, tmp_path):
    top_speeds_df = make_df(spark, "max_velocities", [("182", "80")])
    monthly_export = MonthlyExport(
        spark, str(tmp_path), ExportSettings(features=["hour"])
    )
    for month in (1, 2):
        reports = [make_report(month, ts=f"2012-0{month}-05 08:15:00")]
        batch_df, read_counter = with_read_counter(
            make_df(spark, "reading_feed", reports)
        )
        with patch(
            "jamline.sources.scratch.write_table", wraps=write_table
        ) as write_spy:
            assert monthly_export.refresh(batch_df, top_speeds_df) == [f"2012-0{month}"]
        assert (read_counter.value, write_spy.call_count) == (1, 1)
    assert_same_rows(
        monthly_export.folders.read(), [("0 1:8", "2012-01"), ("0 1:8", "2012-02")]
    )


def test_refresh_skips_invalid_reports_and_deduplicates_in_new_months(spark, tmp_path):
    top_speeds_df = make_df(
        spark, "max_velocities", [("182", "80"), ("", "80"), (None, "80")]
    )
    monthly_export = MonthlyExport(
        spark, str(tmp_path), ExportSettings(features=["hour"])
    )
    invalid_reports = [
        make_report(1, sensor_id=None, ts="2012-01-05 08:15:00"),
        make_report(2, ts=None),
        make_report(3, ts=""),
    ]
    assert (
        monthly_export.refresh(make_df(spark, "reading_feed", []), top_speeds_df) == []
    )
    assert monthly_export.refresh(
        make_df(spark, "reading_feed", invalid_reports), top_speeds_df
    ) == ["2012-01"]
    assert not (tmp_path / "reports").exists()

    batch_df = make_df(
        spark,
        "reading_feed",
        [
            *invalid_reports,
            make_report(4),
            make_report(4),
            make_report(5, sensor_id=""),
        ],
    )
    assert monthly_export.refresh(batch_df, top_speeds_df) == ["2012-01", "2012-03"]
    assert column(
        Archive(spark, f"{tmp_path}/reports", "year_month").read(), "arrival_id"
    ) == [4, 5]
    assert_same_rows(monthly_export.folders.read(), [("0 1:8", "2012-03")] * 2)


def test_each_upload_is_loaded_exactly_once_even_with_old_mtime(spark, tmp_path):
    uploads_dir = tmp_path / "uploads"
    uploads_dir.mkdir()
    (uploads_dir / "a.csv").write_text(
        "182,2012-03-05 08:15:00,12,fast\n,2012-03-05 08:15:00\n\n182,soon\n"
    )
    table = TypedReadingsTable(spark, str(tmp_path / "table"))
    table.load(str(uploads_dir))
    table.load(str(uploads_dir))
    (uploads_dir / "b.csv").write_text("182,1970-01-01 00:00:00,12,30\n")
    os.utime(uploads_dir / "b.csv", (0, datetime(2012, 1, 1).timestamp()))
    table.load(str(uploads_dir))
    assert_same_rows(
        table.accepted().select("year", "velocity"), [(2012, None), (1970, 30.0)]
    )
    assert_same_rows(
        table.quarantined().select("sensor_id", "reason"),
        [(None, "no_sensor"), ("182", "bad_ts")],
    )
    assert {
        path.name for path in (tmp_path / "table/rows/route=accepted").iterdir()
    } == {"year=1970", "year=2012"}


def test_typed_table_export_skips_raw_uploads_and_prunes_year_partitions(
    spark, tmp_path
):
    uploads_dir = tmp_path / "uploads"
    uploads_dir.mkdir()
    lines = [
        "182,2012-03-05 08:15:00,,30.50",
        "182,2012-03-05 09:00:00,,NaN",
        "182,2013-01-01 00:00:00,,30",
    ]
    (uploads_dir / "part-0").write_text("\n".join(lines))
    table = TypedReadingsTable(spark, str(tmp_path / "table"))
    top_speeds_df = make_df(spark, "max_velocities", [("182", "80")])
    table.load(str(uploads_dir))
    settings = ExportSettings().changed(
        features="sensor_id;registration;velocity", end="2012-12-31T23:59:59"
    )
    with unreadable([uploads_dir, tmp_path / "table/rows/route=accepted/year=2013"]):
        table.export(top_speeds_df, settings, f"{tmp_path}/lines")
    assert column(spark.read.text(f"{tmp_path}/lines"), "value") == ["0 1:182 3:30.5"]
    with pytest.raises(FileExistsError):
        table.export(top_speeds_df, settings, f"{tmp_path}/lines")


def test_ingest_job_is_idempotent(spark, sample_dir, tmp_path):
    first_run_rows = ingest_readings_table(
        spark, sample_dir, target=str(tmp_path)
    ).collect()
    assert_same_rows(
        ingest_readings_table(spark, sample_dir, target=str(tmp_path)), first_run_rows
    )


def test_derived_top_speeds_round_trip_with_exact_sensor_ids(
    spark, awkward_dir, tmp_path
):
    derived_rows = derive_max_velocities(
        spark, awkward_dir, target=f"{tmp_path}/list"
    ).collect()
    written_rows = read_top_speeds(spark, f"{tmp_path}/list").collect()
    assert {" ", "413 ", "0413", "４１３"} <= {row.sensor_id_mv for row in derived_rows}
    assert_same_rows(
        [(sensor_id, float(value)) for sensor_id, value in written_rows],
        [row[:2] for row in derived_rows],
    )


def test_revisions_apply_inserts_updates_and_deletes_idempotently(spark, tmp_path):
    revision_date = datetime(2012, 1, 1)
    data_dir = write_tables(
        tmp_path,
        max_velocities=[
            ("1", "80"),
            ("1", "50"),
            ("2", "80"),
            ("3", "n/a"),
            ("3", "n/a"),
            (None, "80"),
        ],
        max_velocity_revisions=[
            (revision_id, revision_date, *change)
            for revision_id, change in enumerate(
                [
                    ("1", "60"),
                    ("1", "70"),
                    ("1", "x"),
                    ("2", None),
                    ("4", "90"),
                    (None, "1"),
                ]
            )
        ],
    )
    for _ in range(2):
        relabel_after_revisions(spark, data_dir, target=f"{tmp_path}/list")
        stored_df = VersionedTable(spark, f"{tmp_path}/list", TOP_SPEED_SCHEMA).read()
        assert_same_rows(
            stored_df,
            [("1", "70"), ("3", "n/a"), ("3", "n/a"), ("4", "90"), (None, "80")],
        )
