import re

import pyarrow.parquet as pq
import pytest

from jamline.catalog import discover_jobs
from jamline.cli import EXIT_INVALID_INPUT, EXIT_TOO_MANY_DROPPED, main
from jamline.sources.training_text import read_lines
from jamline.sources.versioned import VersionedTable
from tests.compare import column
from tests.tables import make_arrow_table, make_report
from tests.test_export import EXPECTED_LINES, write_csv_inputs

pytestmark = pytest.mark.usefixtures("spark")


def test_export_with_stamp_writes_to_timestamped_directory(spark, tmp_path, capsys):
    features = "velocity;period;hour;weekday"
    assert (
        main(
            [
                "export",
                *write_csv_inputs(tmp_path),
                f"{tmp_path}/",
                "0.5",
                features,
                "--stamp",
                "--strict",
            ]
        )
        == 0
    )
    output_dir = capsys.readouterr().out.strip()
    assert re.fullmatch(
        r"\d+-\d+-\d+T\d+\.libsvm", output_dir.removeprefix(f"{tmp_path}/")
    )
    assert column(read_lines(spark, output_dir), "line") == sorted(EXPECTED_LINES)


def test_export_with_time_window_and_padded_layout(spark, tmp_path):
    window = ["2012-03-05T08:15:00", "2012-03-05T08:15:00"]
    assert (
        main(
            [
                "export",
                *write_csv_inputs(tmp_path),
                f"{tmp_path}/out",
                "1",
                ";",
                *window,
                "--layout=padded",
            ]
        )
        == 0
    )
    assert column(read_lines(spark, f"{tmp_path}/out"), "line") == ["0" + " " * 17]


@pytest.mark.parametrize(
    ("parameters", "message"),
    [(["1.5", "hour"], "jam factor"), (["0.5", "Hour"], "Hour")],
)
def test_export_rejects_invalid_parameters_before_writing(
    tmp_path, capsys, parameters, message
):
    assert (
        main(["export", *write_csv_inputs(tmp_path), f"{tmp_path}/out", *parameters])
        == EXIT_INVALID_INPUT
    )
    assert message in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_export_reports_row_counts_and_fails_when_too_many_rows_are_dropped(
    tmp_path, capsys
):
    command = ["export", *write_csv_inputs(tmp_path), f"{tmp_path}/out", "0.5", "hour"]
    (tmp_path / "top_speeds.csv").write_text("1222,100\n")
    assert main(command) == EXIT_TOO_MANY_DROPPED
    assert "no_maximum 5, labelled 2, lines 0" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
    assert main([*command, "--max-lost=0.5"]) == 0
    assert (
        "read 10, bad_ts 0, outside 3, bad_velocity 0, no_maximum 5, labelled 2, lines 2"
        in capsys.readouterr().err
    )


def test_preview_shows_joined_rows_and_unmatched_sensor(tmp_path, capsys):
    assert main(["preview", *write_csv_inputs(tmp_path)]) == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert "|13.40|1.0|182|80|" in output
    assert "|999|NULL|" in output


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_passes_options_and_writes_output(spark, sample_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "select_features",
                sample_dir,
                "features=day;year",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").columns == ["label", "year", "day"]


@pytest.mark.parametrize(
    "command", [["no_such_job", "data"], ["label_jam", "data", "target=x"]]
)
def test_run_rejects_unknown_jobs_and_options(command):
    assert main(["run", *command]) == EXIT_INVALID_INPUT


def test_watch_processes_each_input_file_exactly_once(spark, tmp_path):
    _, top_speeds_path = write_csv_inputs(tmp_path)
    command = ["watch", "export", f"{tmp_path}/inbox", f"{tmp_path}/job"]
    assert main([*command, top_speeds_path]) == EXIT_INVALID_INPUT
    (tmp_path / "inbox").mkdir()
    assert main(command) == EXIT_INVALID_INPUT
    for file_number in (1, 2):
        pq.write_table(
            make_arrow_table("reading_feed", [make_report(file_number)]),
            tmp_path / "inbox" / f"{file_number}.parquet",
        )
        assert main([*command, top_speeds_path]) == 0
        assert read_lines(spark, f"{tmp_path}/job/lines").count() == file_number


def test_folders_lists_current_or_superseded_partition_directories(
    spark, tmp_path, capsys
):
    assert main(["folders", str(tmp_path)]) == EXIT_INVALID_INPUT
    table = VersionedTable(spark, str(tmp_path), "line string, year int", "year")
    for line in ("0 1:8", "1 1:8"):
        table.replace(spark.createDataFrame([(line, 2012)], "line string, year int"))
    for flags, line in (([], "1 1:8"), (["--superseded"], "0 1:8")):
        assert main(["folders", str(tmp_path), *flags]) == 0
        [partition_dir] = capsys.readouterr().out.splitlines()
        assert column(spark.read.parquet(partition_dir), "line") == [line]
