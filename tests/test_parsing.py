"""Test that the fast parsers accept exactly the same inputs as the format regexes. All malformed input is synthetic."""

import math
import re
from datetime import datetime
from itertools import combinations, product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jamline.functions.parsing import (
    NUMBER_PATTERN,
    TIME_PATTERN,
    parse_finite,
    parse_number,
    parse_time,
)
from jamline.operators.readings import is_network_sensor, with_time
from jamline.settings import TimeWindow
from tests.compare import assert_same_rows, column
from tests.tables import EDGE_CASE_NUMBERS, EDGE_CASE_TIMESTAMPS


def parsed(spark, parser, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [
        tuple(row.values())
        for row in df.select("text", parser(F.col("text"))).toArrow().to_pylist()
    ]


def parse_time_with_regex(text):
    try:
        return (
            datetime.fromisoformat(text)
            if text and re.fullmatch(TIME_PATTERN, text)
            else None
        )
    except ValueError:
        return None


def number_by_pattern(text):
    return float(text) if text and re.fullmatch(NUMBER_PATTERN, text) else None


def test_parse_time_matches_regex_on_mutated_timestamps(spark):
    valid_ts = "2012-02-11 01:15:00"
    replacements = ["", *"03-+: TZ.\t"]
    texts = {
        valid_ts[:i] + a + valid_ts[i + 1 : j] + b + valid_ts[j + 1 :]
        for i, j in combinations(range(len(valid_ts) + 2), 2)
        for a, b in product(replacements, replacements)
    }
    texts |= {
        *EDGE_CASE_TIMESTAMPS,
        "2012-03-05 8:1:1:00",
        "2012-03-05 8:1:1+0:0",
        "02012-3-05 08:15:00",
        "2012-03-05 08:15:0Z",
    }
    assert_same_rows(
        parsed(spark, parse_time, list(texts)),
        [(text, parse_time_with_regex(text)) for text in texts],
    )


def test_parse_time_accepts_only_valid_calendar_dates(spark):
    dates = product((0, 1, 4, 1582, 1900, 2000, 2011, 2012, 9999), range(14), range(33))
    texts = [
        f"{year:04}-{month:02}-{day:02} 23:59:59.999999999"
        for year, month, day in dates
    ]
    assert_same_rows(
        parsed(spark, parse_time, texts),
        [(text, parse_time_with_regex(text)) for text in texts],
    )


def test_parse_number_matches_regex_on_all_short_numeric_like_strings(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("01+-.eE dfxp\t", repeat=length)
    ]
    texts += [
        *EDGE_CASE_NUMBERS,
        "0x1p3",
        "+Infinity",
        "-NaN",
        "infinity",
        "+inf",
        "1_0",
        "9" * 400,
        "1\u2028",
        "1\x00",
    ]
    assert_same_rows(
        parsed(spark, parse_number, texts),
        [(text, number_by_pattern(text)) for text in texts],
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.from_regex(NUMBER_PATTERN, fullmatch=True) | st.text(), min_size=30))
def test_parse_finite_accepts_numbers_except_nan_and_infinity(spark, texts):
    values = map(number_by_pattern, texts)
    expected = [
        value if value is not None and math.isfinite(value) else None
        for value in values
    ]
    assert_same_rows(parsed(spark, parse_finite, texts), zip(texts, expected))


def test_parse_number_normalises_negative_zero(spark):
    [(_, value)] = parsed(spark, parse_number, ["-0.0"])
    assert math.copysign(1, value) == 1


def test_network_sensor_ids(spark):
    valid_ids = ["182", "1222", "0413", "+413", " 413 ", "0" * 40 + "413"]
    invalid_ids = [
        "181",
        "1223",
        "-413",
        "413.0",
        "４１３",
        "\t413",
        "9" * 30,
        "x",
        "",
        None,
    ]
    expected = [(text, text in valid_ids) for text in valid_ids + invalid_ids]
    assert_same_rows(
        parsed(spark, is_network_sensor, valid_ids + invalid_ids), expected
    )


def test_window_filter_on_strings_matches_filter_on_parsed_timestamps(spark):
    fractions = [
        "",
        ".0",
        ".000000999",
        ".000001",
        ".4999999",
        ".5",
        ".50",
        ".500000999",
        ".500001",
        ".999999999",
    ]
    texts = [
        f"2012-03-05 08:15:{second}{fraction}"
        for second in ("09", "10", "11")
        for fraction in fractions
    ]
    readings_df = spark.createDataFrame(pa.table({"ts": texts}))
    bounds = [datetime(2012, 3, 5, 8, 15, 10, micros) for micros in (0, 1, 500_000)]
    for window in (TimeWindow(start, end) for start, end in product(bounds, bounds)):
        assert column(with_time(readings_df, window), "ts") == sorted(
            t for t in texts if parse_time_with_regex(t) in window
        )
