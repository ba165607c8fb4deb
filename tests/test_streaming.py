"""Tests for streaming jobs with late data, crashes and replayed micro-batches. The data is synthetic."""

from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from jamline.models.week_rates import WeeklyJamRateModel
from jamline.operators.examples import build_labelled_examples
from jamline.settings import ExportSettings
from jamline.sources.csv_files import watch_readings
from jamline.sources.tables import READING_FIELDS, watch_feed
from jamline.streaming.alerts import JamAlerts
from jamline.streaming.batches import run_available_now
from jamline.streaming.export import StreamingExport
from jamline.streaming.lateness import ArrivalMonitor
from jamline.streaming.scoring import StreamingScorer
from jamline.streaming.sensor_state import SensorState, stream_sensor_state
from jamline.streaming.validation import UploadValidator
from jamline.streaming.windows import JamWindows
from tests.compare import assert_same_rows, column
from tests.scans import unreadable
from tests.stops import stopped_before_publishing
from tests.tables import make_arrow_table, make_df, reading, make_report


class StreamingJobHarness:
    """Feeds a streaming job from an input directory, recreating the job on every run to simulate a restart."""

    def __init__(self, spark, base_dir, job_type, *job_options):
        self._spark = spark
        self._job_type = job_type
        self._job_options = job_options
        self._inbox = base_dir / "inbox"
        self._path = base_dir / "job"
        self._numbers = count()
        self._inbox.mkdir()

    def job(self):
        return self._job_type(self._spark, str(self._path), *self._job_options)

    def deliver(self, *reports: tuple[str, str]):
        rows = [
            make_report(next(self._numbers), ts=ts, velocity=velocity)
            for ts, velocity in reports
        ]
        input_file = self._inbox / f"delivery-{next(self._numbers)}"
        if self._job_type is UploadValidator:
            input_file.write_text(
                "\n".join(
                    ",".join(row[name] for name in READING_FIELDS) for row in rows
                )
            )
        else:
            pq.write_table(make_arrow_table("reading_feed", rows), input_file)
        return self.run()

    def run(self):
        read_stream = (
            watch_readings if self._job_type is UploadValidator else watch_feed
        )
        run_available_now(
            self.job().writer(
                read_stream(self._spark, str(self._inbox)), *self._lookups()
            )
        )
        return self.job().read()

    def _lookups(self):
        top_speeds_df = make_df(self._spark, "max_velocities", [("182", "80")])
        if self._job_type is not StreamingScorer:
            return (
                []
                if self._job_type in (ArrivalMonitor, UploadValidator)
                else [top_speeds_df]
            )
        model_path = self._path.with_name("model")
        if not model_path.exists():
            WeeklyJamRateModel.train(
                build_labelled_examples(
                    make_df(self._spark, "readings", [reading()]), top_speeds_df
                ),
                str(model_path),
            )
        return [WeeklyJamRateModel(self._spark, str(model_path))]

    def forget_commit(self, batch_id: int):
        """Delete the batch's checkpoint commit to simulate a crash right after its output was written."""
        for filename in (str(batch_id), f".{batch_id}.crc"):
            (self._path / "checkpoint" / "commits" / filename).unlink(missing_ok=True)


FIRST_BATCH = [("2012-03-05 08:00:00", "30"), ("2012-03-05 08:15:00", "20")]
SECOND_BATCH = [("2012-03-05 08:15:00.0", "10"), ("2012-03-05 08:30:00", "35")]
THIRD_BATCH = [("2012-03-05 07:50:00", "70"), ("2012-03-05 08:30:00", "36")]
WINDOW_STARTS = [
    datetime(2012, 3, 5, 7 + quarter // 4, quarter % 4 * 15) for quarter in range(7)
]
EXPECTED_WINDOW_COUNTS = [(1, 0), (2, 1), (4, 3), (6, 5), (5, 5), (4, 4), (2, 2)]
EXPECTED_ROWS_BY_JOB = {
    StreamingExport: [
        (f"{label} 1:{hour} 2:1 3:1 4:0.0 5:4.5",)
        for label, hour in [(0, 8)] * 5 + [(1, 7)]
    ],
    JamWindows: [
        ("182", start, n_readings, n_jams, n_jams / n_readings)
        for start, (n_readings, n_jams) in zip(WINDOW_STARTS, EXPECTED_WINDOW_COUNTS)
    ],
    SensorState: [("182", 7, WINDOW_STARTS[6], 36.0, 80.0, 0, 6)],
    JamAlerts: [("182", WINDOW_STARTS[4], WINDOW_STARTS[6], 3, 10.0)],
    ArrivalMonitor: [(date(2012, 3, 5), 6, 2, 1, 0, datetime(2012, 3, 5, 9))],
    StreamingScorer: [
        (arrival_id, "182", int(arrival_id != 6), 1.0)
        for arrival_id in (0, 1, 3, 4, 6, 7)
    ],
    UploadValidator: [
        (*reading(ts=ts, velocity=speed).values(), "accepted")
        for ts, speed in FIRST_BATCH + SECOND_BATCH + THIRD_BATCH
    ],
}


@pytest.mark.parametrize("job_type", EXPECTED_ROWS_BY_JOB)
def test_batch_replayed_after_crash_is_applied_exactly_once(spark, tmp_path, job_type):
    harness = StreamingJobHarness(spark, tmp_path, job_type)
    harness.deliver(*FIRST_BATCH)
    harness.deliver(*SECOND_BATCH)
    harness.forget_commit(1)
    assert_same_rows(harness.deliver(*THIRD_BATCH), EXPECTED_ROWS_BY_JOB[job_type])


@pytest.mark.parametrize(
    ("job_type", "table"),
    [
        (JamWindows, "windows"),
        (SensorState, "sensors"),
        (JamAlerts, "seen"),
        (JamAlerts, "spells"),
        (ArrivalMonitor, "days"),
    ],
)
def test_crash_mid_batch_loses_no_data(spark, tmp_path, job_type, table):
    harness = StreamingJobHarness(spark, tmp_path, job_type)
    rows_before_crash = harness.deliver(*FIRST_BATCH).collect()
    with stopped_before_publishing(f"{table}/_versions/0000000002.json"):
        harness.deliver(*SECOND_BATCH)
    assert_same_rows(harness.job().read(), rows_before_crash)
    assert_same_rows(harness.deliver(*THIRD_BATCH), EXPECTED_ROWS_BY_JOB[job_type])


def test_late_reports_merge_and_extend_jam_episodes_across_month_boundary(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, JamAlerts)
    march_reports = [(f"2012-03-31 23:{minute}:00", "30") for minute in (15, 30, 45)]
    april_reports = [(f"2012-04-01 00:{minute}:00", "20") for minute in (15, 30, 45)]
    assert column(harness.deliver(*march_reports, *april_reports), "n_times") == [3, 3]
    assert column(harness.deliver(("2012-04-01 00:00:00", "25")), "n_times") == [7]
    alerts_df = harness.deliver(
        ("2012-04-01 01:00:00", "5"), ("2012-04-01 00:50:00", "75")
    )
    assert_same_rows(
        alerts_df,
        [("182", datetime(2012, 3, 31, 23, 15), datetime(2012, 4, 1, 1), 8, 5.0)],
    )


def test_multi_day_jam_episode_is_extended(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, JamAlerts)
    timestamps = [
        datetime(2012, 3, 1, 20) + timedelta(minutes=15 * step) for step in range(350)
    ]
    harness.deliver(*((str(ts), "30") for ts in timestamps[:-1]))
    assert_same_rows(
        harness.deliver((str(timestamps[-1]), "9")),
        [("182", timestamps[0], timestamps[-1], 350, 9.0)],
    )


@pytest.mark.parametrize("job_type", [JamAlerts, ArrivalMonitor, JamWindows])
def test_small_batch_does_not_read_or_rewrite_other_date_partitions(
    spark, tmp_path, job_type
):
    def list_data_folders():
        return {file.parent for file in (tmp_path / "job").rglob("part-*")}

    harness = StreamingJobHarness(spark, tmp_path, job_type)
    harness.deliver(*((f"2012-03-{day:02} 08:00:00", "30") for day in range(1, 21)))
    folders_before = list_data_folders()
    with unreadable(
        folder for folder in folders_before if folder.name != "date=2012-03-05"
    ):
        harness.deliver(("2012-03-05 08:10:00", "30"))
    new_files = [
        file
        for folder in list_data_folders() - folders_before
        for file in folder.glob("part-*")
    ]
    assert (
        new_files
        and all(pq.read_metadata(file).num_rows == 1 for file in new_files)
        and len(new_files) <= 2
    )


def test_backlog_is_split_into_micro_batches_without_data_loss(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for i in range(3):
        pq.write_table(
            make_arrow_table("reading_feed", [make_report(i)]),
            tmp_path / "inbox" / f"{i}.parquet",
        )
    job = StreamingExport(spark, f"{tmp_path}/job")
    backlog_df = watch_feed(spark, f"{tmp_path}/inbox", maxBytesPerTrigger=1)
    run_available_now(
        job.writer(backlog_df, make_df(spark, "max_velocities", [("182", "80")]))
    )
    assert (
        job.read().count()
        == len(list((tmp_path / "job/checkpoint/commits").glob("[0-9]")))
        == 3
    )


def test_streaming_export_accepts_batch_export_settings(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, StreamingExport, ExportSettings(0.3, ["velocity"])
    )
    assert column(harness.deliver(*FIRST_BATCH), "line") == ["0 1:20", "1 1:30"]


def test_uploads_are_routed_to_accepted_or_quarantine_one_file_per_trigger(
    spark, tmp_path
):
    (tmp_path / "inbox").mkdir()
    lines = [
        "413,2012-03-05 08:15:00,1,30",
        "413,soon",
        "413,2020-01-01 00:00:00",
        "7,2012-03-05 08:15:00",
    ]
    for i, line in enumerate(lines):
        (tmp_path / "inbox" / f"{i}.csv").write_text(line)
    validator = UploadValidator(spark, f"{tmp_path}/job")
    run_available_now(
        validator.writer(
            watch_readings(spark, f"{tmp_path}/inbox", maxFilesPerTrigger=1)
        )
    )
    assert column(validator.read("quarantine"), "verdict") == [
        "bad_sensor",
        "bad_ts",
        "out_of_span",
    ]
    assert column(
        spark.read.parquet(f"{tmp_path}/job/rows/route=accepted"), "velocity"
    ) == ["30"]


def test_replay_rejects_existing_target_dir(spark, sample_dir, tmp_path):
    with pytest.raises(FileExistsError):
        stream_sensor_state(spark, sample_dir, target=str(tmp_path))
