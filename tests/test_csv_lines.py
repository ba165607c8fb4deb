"""CSV parsing must be consistent across files, streams and stored lines. All lines, even corrupt ones, are synthetic."""

import pytest

from jamline.plans.inputs import (
    name_positional_columns,
    scan_max_velocity_csv,
    scan_readings_csv,
)
from jamline.sources.csv_files import (
    read_readings,
    read_top_speeds,
    restore_files,
    write_top_speeds,
)
from jamline.sources.tables import READING_FIELDS
from jamline.streaming.validation import stream_csv_validation
from tests.compare import assert_same_rows
from tests.tables import make_df, write_tables

FIELDS_BY_LINE = {
    "\ufeff182,first": ["\ufeff182", "first"],
    "\t": ["\t"],
    "\x01\x1f": ["\x01\x1f"],
    " \x00 ": [" \x00 "],
    "wide" + "," * 300_000 + "end": ["wide"],
    '"wide, quoted"' + ',""' * 300_000: ["wide, quoted"],
    f'"{"long," * 20_000}",x': ["long," * 20_000, "x"],
    '1,2,3,4,5,6,7,8,"9,9","10': [*"12345678", "9,9"],
    "\ufeff182,last": ["\ufeff182", "last"],
}
LINES = [*FIELDS_BY_LINE, "", "   "]


def expected_rows(n_fields):
    return [
        (fields + [None] * n_fields)[:n_fields] for fields in FIELDS_BY_LINE.values()
    ]


@pytest.mark.parametrize(
    "job", [scan_readings_csv, name_positional_columns, stream_csv_validation]
)
def test_parses_all_lines_except_empty_or_space_only(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path, reading_lines=[(i, 1, line) for i, line in enumerate(LINES)]
    )
    assert_same_rows(job(spark, data_dir).select(*READING_FIELDS), expected_rows(9))


def test_top_speeds_csv_is_parsed_like_readings(spark, tmp_path):
    data_dir = write_tables(tmp_path, max_velocity_lines=list(enumerate(LINES)))
    assert_same_rows(scan_max_velocity_csv(spark, data_dir), expected_rows(2))


@pytest.mark.parametrize("n_files", [1, 20])
def test_parsing_is_independent_of_line_order_and_file_count(spark, n_files):
    lines_df = make_df(
        spark, "max_velocity_lines", enumerate(reversed(LINES))
    ).repartition(n_files)
    assert_same_rows(read_readings(spark, restore_files(lines_df)), expected_rows(9))


def test_ids_with_quotes_and_commas_round_trip_through_csv(spark, tmp_path):
    rows = [('a"b', "80"), ('a,"b",', "50"), ("a\\", "30")]
    write_top_speeds(make_df(spark, "max_velocities", rows), f"{tmp_path}/list")
    assert_same_rows(read_top_speeds(spark, f"{tmp_path}/list"), rows)
