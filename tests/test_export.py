"""Test the export on synthetic readings with hand-computed expected output."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from jamline.functions.features import FEATURES
from jamline.operators.examples import build_training_lines
from jamline.plans.export import export_csv, export_runs
from jamline.settings import DEFAULT_SETTINGS, ExportSettings, TimeWindow
from jamline.sources.csv_files import read_readings
from jamline.sources.training_text import read_vectors
from tests.compare import assert_same_rows, column
from tests.tables import make_df, reading

READINGS_CSV = """\
182,2012-03-05 08:15:00,12,30,0.0,4.5,52.52,13.40,1.0
182,2012-03-05 12:00:00,20,40,0.0,7.0,52.52,13.40,1.0,a tenth field
182,2012-03-11 05:59:00,0,0,1.2,-3.5,52.52,13.40,0.5
182,2012-02-29 18:00:00.0,7,-1,0.0,1.0,52.52,13.40,1.0
"182","2013-07-06 06:00:00","9","79.50"
1222,2009-01-01 00:00:00,3,95.5,0.0,-8.0,52.48,13.35,1.0
1222,2014-12-31 23:59:59,5,49.99,0.3,2.0,52.48,13.35,1.0
1222,2008-12-31 23:59:59,4,20,0.0,-7.0,52.48,13.35,1.0
1222,2014-12-31 23:59:59.5,4,20,0.0,2.0,52.48,13.35,1.0
999,2015-01-01 00:00:00,1,10,0.0,1.0,52.50,13.30,1.0
"""
TOP_SPEEDS_CSV = "182,80\n1222,100\n700,60\n"
EXPECTED_LINES = [
    "0 1:8 2:1 3:1 4:30",
    "1 1:12 2:1 3:2 4:40",
    "1 1:5 2:7 3:4 4:0",
    "0 1:18 2:3 3:3 4:-1",
    "1 1:6 2:6 3:1 4:79.50",
    "1 1:0 2:4 3:4 4:95.5",
    "0 1:23 2:3 3:3 4:49.99",
]


def write_csv_inputs(input_dir) -> tuple[str, str]:
    (input_dir / "readings.csv").write_text(READINGS_CSV)
    (input_dir / "top_speeds.csv").write_text(TOP_SPEEDS_CSV)
    return str(input_dir / "readings.csv"), str(input_dir / "top_speeds.csv")


def collect_training_lines(spark, row, top_speeds=(("182", "80"),), **options):
    inputs = make_df(spark, "readings", [row]), make_df(
        spark, "max_velocities", top_speeds
    )
    return column(build_training_lines(*inputs, ExportSettings(**options)), "line")


@pytest.mark.parametrize("strict", [False, True])
def test_export_csv_end_to_end(spark, tmp_path, strict):
    settings = ExportSettings.parse(
        "0.5", "velocity;period;hour;weekday", strict=strict
    )
    lines_df = export_csv(
        spark, *write_csv_inputs(tmp_path), str(tmp_path / "out"), settings
    )
    output_text = "".join(
        part.read_text() for part in (tmp_path / "out").glob("part-*")
    )
    assert (
        column(lines_df, "line")
        == sorted(output_text.splitlines())
        == sorted(EXPECTED_LINES)
    )


def test_export_raises_on_missing_input_or_existing_target(spark, tmp_path):
    readings_path, top_speeds_path = write_csv_inputs(tmp_path)
    with pytest.raises(FileNotFoundError):
        export_csv(
            spark,
            readings_path,
            str(tmp_path / "none*.csv"),
            str(tmp_path / "out"),
            DEFAULT_SETTINGS,
        )
    with pytest.raises(FileExistsError):
        export_csv(
            spark, readings_path, top_speeds_path, str(tmp_path), DEFAULT_SETTINGS
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "readings.csv",
        "top_speeds.csv",
    ]


def test_encodes_all_features(spark):
    assert collect_training_lines(spark, reading(), features=FEATURES) == [
        "0 1:182 2:1330935300000 3:2012 4:3 5:5 6:8 7:15 8:1 9:1 10:12 11:30 12:0.0 13:4.5 14:1.0 15:52.52 16:13.40"
    ]


@pytest.mark.parametrize(
    ("fields", "options", "line"),
    [
        ({}, {"features": []}, "0"),
        ({}, {"features": ["latitude", "completeness"]}, "0 1:1.0 2:52.52"),
        (
            {},
            {"features": ["timestamp", "hour"], "zone": "Europe/Berlin"},
            "0 1:1330931700000 2:8",
        ),
        ({"rainfall": None, "temperature": " 4.50 "}, {}, "0 1:8 2:1 3:1 5:4.50"),
        ({"rainfall": "1e999", "temperature": "NaN"}, {}, "0 1:8 2:1 3:1"),
        ({}, {"features": [], "layout": "padded"}, "0" + " " * 17),
        (
            {},
            {"features": ["hour", "weekday", "velocity"], "layout": "padded"},
            "0      1:8  2:1   3:30      ",
        ),
        (
            {
                "registration": "(7)",
                "rainfall": "1,5",
                "temperature": None,
                "longitude": "",
            },
            {
                "features": ["registration", "rainfall", "temperature", "longitude"],
                "layout": "padded",
            },
            "0          1:7  2:1 5 3:null   4: ",
        ),
    ],
)
def test_encoding(spark, fields, options, line):
    assert collect_training_lines(spark, reading(**fields), **options) == [line]


@pytest.mark.parametrize(
    ("velocity", "top_speed", "jam_factor", "label"),
    [
        ("40", "80", 0.5, "1"),
        ("39.99", "80", 0.5, "0"),
        ("55", "100", 0.55, "0"),
        ("-0.0", "80", 0.5, "1"),
        ("-1", "0", 0.5, "0"),
        ("NaN", "80", 0.5, "1"),
        ("30", "NaN", 0.5, "1"),
        ("30", "Infinity", 0.5, "0"),
        ("Infinity", "Infinity", 1, "1"),
    ],
)
def test_labels(spark, velocity, top_speed, jam_factor, label):
    row = reading(velocity=velocity)
    assert collect_training_lines(
        spark, row, [("182", top_speed)], jam_factor=jam_factor, features=[]
    ) == [label]


def test_duplicate_sensor_in_lookup_produces_two_lines(spark):
    assert collect_training_lines(
        spark, reading(), [("182", "80"), ("182", "50")], features=[]
    ) == ["0", "1"]


def test_reversed_window_produces_no_lines(spark):
    assert (
        collect_training_lines(
            spark,
            reading(),
            window=TimeWindow(datetime(2013, 1, 1), datetime(2011, 1, 1)),
        )
        == []
    )


@pytest.mark.parametrize(
    ("fields", "reason"),
    [
        ({"ts": None}, "bad_ts"),
        ({"ts": "2020-02-30 08:15:00"}, "bad_ts"),
        ({"velocity": None}, "bad_velocity"),
        ({"velocity": "abc"}, "bad_velocity"),
        ({"sensor_id": "0182"}, "no_maximum"),
        ({"sensor_id": None}, "no_maximum"),
        ({"sensor_id": "700"}, "bad_maximum"),
    ],
)
def test_invalid_readings_are_dropped_or_raise_in_strict_mode(spark, fields, reason):
    top_speeds = [("182", "80"), ("700", "n/a"), (None, "80")]
    assert collect_training_lines(spark, reading(**fields), top_speeds) == []
    with pytest.raises(SparkRuntimeException, match=reason):
        collect_training_lines(spark, reading(**fields), top_speeds, strict=True)


def test_run_with_colliding_timestamp_does_not_overwrite_output(spark, tmp_path):
    inputs = make_df(spark, "readings", [reading()]), make_df(
        spark, "max_velocities", [("182", "80")]
    )
    runs = [
        (datetime(2017, 2, 5, 1, 11), ExportSettings(0.3)),
        (datetime(2017, 2, 5, 11, 1), ExportSettings(0.7)),
    ]
    report_df = export_runs(*inputs, runs, f"{tmp_path}/set-")
    assert_same_rows(
        report_df, [(1, "17-2-5T111", True, 1, 0), (2, "17-2-5T111", False, 1, 0)]
    )
    assert [path.name for path in tmp_path.iterdir()] == ["set-17-2-5T111.libsvm"]


def test_labels_and_features_round_trip_through_mllib(spark, tmp_path):
    settings = ExportSettings.parse(
        "0.5", "hour;velocity;temperature", "2013-01-01T00:00:00", "2014-12-31T23:59:59"
    )
    export_csv(spark, *write_csv_inputs(tmp_path), str(tmp_path / "out"), settings)
    loaded = [
        (row.label, *row.features.toArray())
        for row in read_vectors(spark, str(tmp_path / "out"), 3).collect()
    ]
    assert sorted(loaded) == [(0, 23, 49.99, 2), (1, 6, 79.5, 0)]


@pytest.mark.parametrize(
    "line", ["0 2:1 1:1", "0 1:1 1:2", "0 1:null", "0 4:1", "jam 1:1"]
)
def test_read_vectors_raises_on_malformed_line(spark, tmp_path, line):
    (tmp_path / "part-0").write_text(line + "\n")
    with pytest.raises(Py4JJavaError):
        read_vectors(spark, str(tmp_path), 3).collect()


def test_csv_reader_preserves_raw_field_values(spark, tmp_path):
    lines = [
        '1,"",,"a,b"," x ", y ,"z\\",null,Störung',
        "   ",
        "#c",
        "d" + "," * 30_000,
    ]
    (tmp_path / "odd.csv").write_text("\n".join(lines), encoding="utf-8")
    first_row = ("1", None, None, "a,b", " x ", " y ", "z\\", "null", "Störung")
    assert_same_rows(
        read_readings(spark, str(tmp_path)),
        [first_row, ("#c", *[None] * 8), ("d", *[None] * 8)],
    )
