"""Builders for small test input tables. All rows, including the malformed ones, are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from jamline.sources.tables import READING_FIELDS, TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "0413",
    "413 ",
    "+413",
    "413.0",
    "S413",
    "s413",
    "４１３",
    "a/b=c%",
    "9" * 300,
    "😀",
    "￮",
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "null",
        "n/a",
        "1,5",
        "(3)",
        "50 km/h",
        "7d",
        "0x10",
        "inf",
        "nan",
        "５４",
        "12\xa0",
        "\t7",
        ".",
    ),
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        "1e999",
        "-0.0",
        "0",
        "-1",
        " 12 ",
        "+7.",
        ".5",
        "4.7E+01",
        "4e-1",
        "1e9",
    ),
    "E017 loop open (lane 2), retry; " * 40,
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "no sync",
        "2012-03-05",
        "2012-03-05T08:15:00",
        " 2012-03-05 08:15:00",
        "2012-3-5 08:15:00",
    ),
    *(
        "2012-02-30 08:15:00",
        "2011-02-29 08:15:00",
        "2012-03-05 24:00:00",
        "2012-03-05 08:15:60",
    ),
    *(
        "0000-01-01 00:00:00",
        "2012-03-05 08:15:00.",
        "2012-03-05 08:15:00.0123456789",
        "2012-03-05 08:15:00\u2028",
    ),
    *(
        "1969-12-31 23:59:59.9995",
        "2036-02-07 06:28:16",
        "2008-12-31 23:59:59.999999999",
        "2009-01-01 00:00:00.0",
    ),
    *(
        "2014-12-31 23:59:59",
        "2014-12-31 23:59:59.0000009",
        "2014-12-31 23:59:59.000001",
        "2013-10-27 02:30:00.5",
    ),
    *("2012-03-25 02:30:00", "2012-10-28 02:30:00", "2012-02-29 18:00:00"),
]

# Start just before DST transitions and month or year boundaries, where time bucketing is most error-prone.
_RUN_STARTS = [
    datetime(2008, 12, 31, 23, 0),
    datetime(2010, 6, 30, 22, 30),
    datetime(2012, 3, 11, 1, 0),
    datetime(2012, 11, 4, 0, 30),
    datetime(2013, 12, 31, 22, 30),
    datetime(2014, 12, 31, 22, 0),
]
_SENSOR_POSITIONS = {
    "413": (51.3308, 10.6171),
    "414": (51.3331, 10.6203),
    "0413": (51.3309, 10.6172),
    "182": (-0.001, 179.999),
    "1222": (0.001, -179.999),
    "a/b=c%": (89.999, 10.0),
    "": (89.999, -170.0),
    "700": (48.0, 11.0),
    "999": (48.0, 11.0),
}
_TOP_SPEEDS = [
    *(
        ("413", "100"),
        ("414", "80"),
        ("414", "80.0"),
        ("0413", " 60"),
        ("182", "80"),
        ("182", "50"),
        ("1222", "100"),
    ),
    *(
        ("a/b=c%", "70"),
        ("", "90"),
        ("700", "80"),
        ("700", "n/a"),
        ("S413", "NaN"),
        ("s413", "Infinity"),
        ("😀", "80"),
    ),
    *(
        ("+413", "-1"),
        ("413 ", None),
        ("413.0", "0"),
        ("9" * 300, "80"),
        (None, "80"),
        ("555", "120"),
    ),
    ("sensor_id_mv", "max_velocity"),
]
_REQUESTS = [
    ("0.5", "hour;weekday", None, None),
    (" 1 ", "velocity;hour;hour;;", "2012-01-01T00:00:00", "2012-12-31 23:59:59.5"),
    ("4e-1", ";", "2031-01-01T00:00:00", None),
    ("0.5", "hour", "2014-01-01T00:00:00", "2010-01-01T00:00:00"),
    ("0.5", "hour", "2009-01-01T00:00:00", "2014-12-31T23:59:59.0000001"),
    ("0.5", "hour", "2009-01-01T00:00:00", "2014-12-31T23:59:59.5"),
    ("0.5", ";hour", None, None),
    ("0.5", "", None, None),
    ("0_1", "speed", "soon", "later"),
    (None, None, None, None),
]


def reading(sensor_id="182", ts="2012-03-05 08:15:00", velocity="30", **fields) -> dict:
    """Build a sensor reading with default values; keyword arguments override individual fields."""
    base_values = (sensor_id, ts, "12", velocity, "0.0", "4.5", "52.52", "13.40", "1.0")
    return {**dict(zip(READING_FIELDS, base_values)), **fields}


def make_report(arrival_id: int, **fields) -> dict:
    """Build a ``reading_feed`` record with default values and an arrival time of 09:00."""
    return {
        "arrival_id": arrival_id,
        "arrived_at": datetime(2012, 3, 5, 9),
        **reading(**fields),
    }


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples, using the schema of the named input table."""
    column_types = dict(
        column.split() for column in TABLE_SCHEMAS[table_name].split(", ")
    )
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(column_types, row))
            for row in rows
        ],
        schema,
    )


def make_df(spark, table_name: str, rows):
    """Like :func:`make_arrow_table`, but return a Spark DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **rows) -> str:
    """Write each input table as Parquet and return the directory path. Tables not given are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    """Write input tables of edge cases, skewed so that one sensor has about a third of the rows."""
    rng = random.Random(7)
    readings = _generate_edge_case_readings(rng)
    return write_tables(
        data_dir,
        readings=readings,
        reading_feed=_to_feed_rows(
            rng.sample(readings, 300) + _generate_edge_case_readings(rng), rng
        ),
        reading_lines=_to_upload_rows(_generate_edge_case_readings(rng)),
        max_velocities=_TOP_SPEEDS,
        max_velocity_lines=list(
            enumerate(
                [
                    *map(_to_csv_line, _TOP_SPEEDS),
                    "",
                    "  ",
                    ",",
                    "1142",
                    '546,70,"a, b"',
                ]
            )
        ),
        max_velocity_revisions=[
            (
                revision_id,
                rng.choice(_RUN_STARTS) + timedelta(hours=1),
                rng.choice([*_SENSOR_POSITIONS, None, "1"]),
                value,
            )
            for revision_id, value in enumerate(
                rng.choices(["40", "70.5", "120", None, "", "NaN", "-5"], k=60)
            )
        ],
        export_requests=[(i - 1, *request) for i, request in enumerate(_REQUESTS)],
        incident_log=[_make_incident(incident_id, rng) for incident_id in range(80)],
    )


def _make_incident(incident_id: int, rng: random.Random) -> tuple:
    start = rng.choice(_RUN_STARTS) + timedelta(minutes=5 * rng.randrange(30))
    end = start + timedelta(minutes=rng.choice([-5, 0, 10, 45, 60, 30_000]))
    interval = rng.choices(
        [(start, end), (None, end), (start, None), (datetime.min, _RUN_STARTS[1])],
        [20, 1, 1, 1],
    )[0]
    return (
        incident_id,
        rng.choice([*_SENSOR_POSITIONS, None]),
        rng.choice(["accident", "", None]),
        *interval,
    )


def _generate_edge_case_readings(rng: random.Random) -> list[dict]:
    rows = [
        row
        for start in _RUN_STARTS
        for sensor_id in _SENSOR_POSITIONS
        for row in _generate_sensor_run(sensor_id, start, rng)
    ]
    for field in READING_FIELDS:
        edge_case_values = {"sensor_id": EDGE_CASE_IDS, "ts": EDGE_CASE_TIMESTAMPS}.get(
            field, EDGE_CASE_NUMBERS
        )
        rows += [{**rng.choice(rows), field: value} for value in edge_case_values * 3]
    return (
        rows
        + rng.sample(rows, 60)
        + [reading("413")] * 40
        + [dict.fromkeys(READING_FIELDS)]
    )


def _generate_sensor_run(sensor_id: str, event_time: datetime, rng: random.Random):
    is_hot_key = sensor_id == "413"
    speed = 20.0
    for _ in range(110 if is_hot_key else 28):
        gap_seconds = rng.choices(
            [61.25 if is_hot_key else 300, 900, 900.000001], [30, 2, 1]
        )[0]
        event_time += timedelta(seconds=gap_seconds)
        if rng.random() < 0.25:
            speed = rng.choice(
                [0.0, 25.0, 40.0, 50.0, 55.0, round(rng.uniform(1, 100), 2)]
            )
        latitude, longitude = _SENSOR_POSITIONS[sensor_id]
        yield reading(
            sensor_id,
            event_time.isoformat(" ", rng.choice(["auto", "microseconds"])),
            rng.choice([f"{speed:g}", f"{speed:.2f}"]),
            registration=str(rng.randrange(20)),
            rainfall=rng.choice(["0.0", "0.0", "1.20"]),
            temperature=f"{rng.uniform(-5, 15):.1f}",
            latitude=f"{latitude + rng.choice([0, 0, 0.0002]):.5f}",
            longitude=f"{longitude:.5f}",
        )


def _to_feed_rows(readings: list[dict], rng: random.Random) -> list[dict]:
    rng.shuffle(readings)
    return [
        {
            "arrival_id": arrival_id,
            "arrived_at": rng.choice(_RUN_STARTS) + timedelta(hours=rng.randrange(4)),
            **row,
        }
        for arrival_id, row in enumerate(readings)
    ]


def _to_upload_rows(readings: list[dict]) -> list[tuple]:
    lines = [_to_csv_line(row.values()) for row in readings]
    malformed_lines = [
        ",".join(READING_FIELDS),
        ",,,,,,,,",
        "413;2012-03-05 08:15:00;9",
        "#413",
        '"413\\","x"',
        lines[0] + ",7",
    ]
    numbered_lines = [
        (i // 20, i % 20, line) for i, line in enumerate(lines + malformed_lines)
    ]
    return [*numbered_lines, (0, 20, ""), (-1, 1, ""), (-1, 2, "   ")]


def _to_csv_line(fields) -> str:
    return ",".join(
        "" if field is None else f'"{field}"' if "," in field or not field else field
        for field in fields
    )
