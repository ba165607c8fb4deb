"""Test the distributed operators against brute-force results, using small blocks to exercise block boundaries."""

import math
import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from jamline.functions.clock import QUARTER_HOUR
from jamline.operators.components import find_connected_components
from jamline.operators.examples import load_examples
from jamline.operators.medians import exact_medians
from jamline.operators.proximity import find_nearby_pairs
from jamline.operators.readings import with_position
from jamline.operators.regions import label_regions, pack_cell, unpack_cell
from jamline.operators.runs import merge_intervals, find_state_runs
from jamline.reports.spatial import jam_regions
from tests.compare import assert_same_rows

MIDNIGHT = datetime(2012, 3, 11)


def flood_fill(cells) -> list[set]:
    """Return the connected components of the cells, treating diagonal neighbours as adjacent."""
    unvisited, regions = set(cells), []
    while unvisited:
        region = [unvisited.pop()]
        for cell in region:
            neighbours = unvisited & set(
                product(*(range(coord - 1, coord + 2) for coord in cell))
            )
            unvisited -= neighbours
            region += neighbours
        regions.append(set(region))
    return regions


@pytest.mark.parametrize(
    "block", [timedelta(minutes=1), timedelta(minutes=25), timedelta(days=30)]
)
def test_state_runs_are_independent_of_block_length(spark, block):
    rng, rows, expected = random.Random(1), [], []
    for sensor_id in "ab":
        timestamp, state, runs = MIDNIGHT, 0, []
        for _ in range(600):
            gap = timedelta(seconds=rng.choice([1, 60, 60, 300, 300, 300, 900, 901]))
            state_changed = rng.random() < 0.3
            timestamp = timestamp + gap
            state = state ^ state_changed
            if state_changed or gap > QUARTER_HOUR or not runs:
                runs.append([])
            runs[-1].append((sensor_id, timestamp, state, rng.random()))
        for run, next_run in pairwise([*runs, None]):
            rows += run
            _, timestamps, states, speeds = zip(*run)
            if len(run) >= 3:
                next_ts = next_run and next_run[0][1]
                expected.append(
                    (
                        sensor_id,
                        states[0],
                        timestamps[0],
                        timestamps[-1],
                        len(run),
                        min(speeds),
                        next_ts,
                    )
                )
    df = spark.createDataFrame(
        rows, "sensor_id string, measured_at timestamp_ntz, state int, speed double"
    )
    assert_same_rows(
        find_state_runs(df, QUARTER_HOUR, F.col("n_times") >= 3, block), expected
    )


def test_merge_intervals_handles_nested_intervals(spark):
    def make_interval(start_minute, end_minute, n_times, min_speed):
        return (
            "a",
            MIDNIGHT + timedelta(minutes=start_minute),
            MIDNIGHT + timedelta(minutes=end_minute),
            n_times,
            min_speed,
        )

    rows = [
        make_interval(0, 200, 40, 9.0),
        make_interval(50, 50, 1, 3.0),
        make_interval(215, 220, 2, 8.0),
        make_interval(236, 236, 1, 7.0),
    ]
    schema = "sensor_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, n_times bigint, lowest_velocity double"
    merged_df = merge_intervals(spark.createDataFrame(rows, schema), QUARTER_HOUR)
    assert_same_rows(merged_df, [make_interval(0, 220, 43, 3.0), rows[-1]])


@pytest.mark.parametrize("max_values", [8, 100_000])
def test_medians_are_exact_when_candidate_ranges_are_narrowed(spark, max_values):
    rng = random.Random(2)
    groups = {
        "odd": [rng.gauss(51.3, 1e-6) for _ in range(2001)],
        "even": [rng.lognormvariate(0, 20) for _ in range(2000)],
        "two camps": [
            sign * 1000 + rng.random() for sign in (-1, 1) for _ in range(320)
        ],
        "heavy end": [rng.random() for _ in range(500)] + [7.0] * 500,
        "single": [4.0],
    }
    rows = [
        (name, value, weight)
        for name, values in groups.items()
        for value, weight in Counter(values).items()
    ]
    rows += [("odd", None, 9000), ("none", None, 1)]
    histogram_df = spark.createDataFrame(
        rows, "name string, value double, weight bigint"
    )
    medians = {
        row.name: row
        for row in exact_medians(histogram_df, ["name"], max_values).collect()
    }
    assert {name: medians[name].median for name in groups} == {
        n: statistics.median(v) for n, v in groups.items()
    }
    assert (medians["none"].median, medians["odd"].weight) == (None, 11_001)


def test_connected_components_of_random_chain_star_and_self_loops(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
        (7, 7),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1100), 2000]
    ]
    assert_same_rows(
        find_connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        expected,
    )


@pytest.mark.parametrize("tile", [(3, 2, 2), (256, 64, 64)])
def test_regions_are_independent_of_tile_size(spark, tile):
    rng = random.Random(4)
    cells = {
        (rng.randrange(30), rng.randrange(-6, 6), rng.randrange(-6, 6))
        for _ in range(350)
    }
    cells |= {
        (10**9 + offset, 18_000, sign * 36_000)
        for offset in range(40)
        for sign in (-1, 1)
    }
    df = spark.createDataFrame(list(cells), "slot bigint, north int, east int")
    labelled_df = label_regions(
        df.select(pack_cell(*map(F.col, df.columns)).alias("cell")), tile
    )
    expected = [
        (*cell, *min(region)) for region in flood_fill(cells) for cell in region
    ]
    assert_same_rows(
        labelled_df.select(*unpack_cell(F.col("cell")), *unpack_cell(F.col("region"))),
        expected,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_jam_regions_match_flood_fill(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    slot_duration = timedelta(minutes=5)
    sensors_by_cell = {}
    for jam in with_position(load_examples(spark, data_dir)).filter("jam").collect():
        cell = (
            (jam.measured_at - MIDNIGHT) // slot_duration,
            math.floor(jam.lat * 200),
            math.floor(jam.lon * 200),
        )
        sensors_by_cell.setdefault(cell, set()).add(jam.sensor_id)
    expected = []
    for region in flood_fill(sensors_by_cell):
        (first_slot, north, east), (last_slot, _, _) = min(region), max(region)
        n_sensors = len(set().union(*map(sensors_by_cell.get, region)))
        expected.append(
            (
                MIDNIGHT + first_slot * slot_duration,
                north,
                east,
                MIDNIGHT + last_slot * slot_duration,
                len(region),
                n_sensors,
            )
        )
    assert_same_rows(jam_regions(spark, data_dir), expected)


def test_finds_nearby_pairs_at_pole_and_across_antimeridian(spark):
    rng = random.Random(5)
    coords = [(51.3 + rng.random() / 50, 10.6 + rng.random() / 50) for _ in range(60)]
    coords += [(90 - rng.random() / 100, rng.uniform(-180, 180)) for _ in range(40)]
    coords += [
        (rng.uniform(-0.005, 0.005), sign * (180 - rng.random() / 100))
        for sign in (-1, 1) * 20
    ]
    sensors = [(f"{i:03}", *coord) for i, coord in enumerate(coords)]

    def great_circle_metres(a, b):
        angles = [map(math.radians, sensor[1:]) for sensor in (a, b)]
        points = [
            (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            )
            for lat, lon in angles
        ]
        return 2 * 6_371_000 * math.asin(math.dist(*points) / 2)

    expected = [
        (a[0], b[0], great_circle_metres(a, b))
        for a, b in combinations(sensors, 2)
        if great_circle_metres(a, b) <= 500
    ]
    df = spark.createDataFrame(sensors, "sensor_id string, lat double, lon double")
    assert_same_rows(find_nearby_pairs(df, 500), expected)
