"""Test report jobs against small synthetic edge-case datasets with hand-calculated expected results."""

import math
from datetime import datetime

import pytest

from jamline.catalog import discover_jobs
from tests.compare import assert_same_rows
from tests.tables import reading, make_report, write_tables

JAM, FREE = "30", "70"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job by name. `max_velocities` defaults to 100 for each sensor in the readings."""

    def run_job(job_name, readings, **tables):
        max_velocities = [
            (sensor_id, "100") for sensor_id in {row["sensor_id"] for row in readings}
        ]
        data_dir = write_tables(
            tmp_path,
            **{"readings": readings, "max_velocities": max_velocities, **tables},
        )
        return discover_jobs()[job_name](spark, data_dir)

    return run_job


def at(time_str: str) -> str:
    """Return a timestamp string for the given time of day on Monday, 5 March 2012."""
    return f"2012-03-05 {time_str}"


def time(time_str: str) -> datetime:
    return datetime.fromisoformat(at(time_str))


def test_weather_treats_zero_as_dry_and_frost_free_and_lift_is_null_without_jams(run):
    readings = [
        reading(ts=at("06:00:00"), velocity=JAM, rainfall="0.1", temperature="-0.1"),
        reading(ts=at("11:59:59"), velocity=JAM, rainfall="0", temperature="-0.0"),
        reading(velocity=FREE, rainfall="-1", temperature="0"),
        reading(velocity=FREE, rainfall="NaN", temperature=None),
        reading(ts=at("05:59:59"), velocity=FREE),
    ]
    expected = [(1, "wet", "yes", 1, 1, 1.0, 2.0), (1, "dry", "no", 2, 1, 0.5, 1.0)]
    expected += [
        (1, "unknown", "unknown", 1, 0, 0.0, 0.0),
        (4, "dry", "no", 1, 0, 0.0, None),
    ]
    assert_same_rows(run("jam_rate_by_weather", readings), expected)


def test_top_sensors_break_ties_by_code_point_and_count_distinct_slots(run):
    readings = [reading(str(i)) for i in range(1, 12)] + [reading("9", at("08:19:59"))]
    readings += [
        reading("z", at("08:19:59")),
        reading("z", at("08:20:00")),
        reading("z", at("09:00:00"), FREE),
    ]
    tied_ids = ["1", "10", "11", "2", "3", "4", "5", "6", "7"]
    expected = [
        (2012, 1, "z", 2, 3),
        *((2012, rank, sensor, 1, 1) for rank, sensor in enumerate(tied_ids, start=2)),
    ]
    assert_same_rows(
        run("top_jammed_sensors", [*readings, reading("0", velocity=FREE)]), expected
    )


def test_velocity_at_threshold_is_jammed_at_55_percent_but_not_at_50_percent(run):
    readings = [
        reading(str(i), velocity=velocity)
        for i, velocity in enumerate(["55", "50", "0", "NaN"])
    ]
    expected = [
        (pct, 4, 2, 0.5, 2) if pct >= 55 else (pct, 4, 0, 0.0, 0)
        for pct in range(5, 101, 5)
    ]
    assert_same_rows(run("jam_factor_sweep", readings), expected)


def test_rollup_counts_are_additive_except_distinct_sensors(run):
    readings = [
        reading(),
        reading(ts="2012-04-01 00:00:00", velocity="0"),
        reading("7", "2013-04-30 23:59:59", FREE),
    ]
    expected = [
        (2012, 3, 1, 1, 1.0, 0, 1),
        (2012, 4, 1, 0, 0.0, 1, 1),
        (2012, 0, 2, 1, 0.5, 1, 1),
    ]
    expected += [
        (2013, 4, 1, 0, 0.0, 0, 1),
        (2013, 0, 1, 0, 0.0, 0, 1),
        (0, 0, 3, 1, 1 / 3, 1, 2),
    ]
    assert_same_rows(run("label_balance_rollup", readings), expected)


def test_correlation_excludes_non_finite_feature_values(run):
    rows = [
        (JAM, "1", "5", "1"),
        (FREE, "2", "3", "n/a"),
        (FREE, "3", "Infinity", None),
    ]
    readings = [
        reading(velocity=v, registration=n, rainfall=r, temperature=t)
        for v, n, r, t in rows
    ]
    result_df = run("feature_label_correlation", readings)
    expected = [("registration", 3, math.sqrt(3) / 2), ("rainfall", 2, -1.0)]
    expected += [("temperature", 1, None), ("hour", 3, None)]
    assert_same_rows(
        result_df.filter(
            result_df.feature.isin([feature for feature, _, _ in expected])
        ),
        expected,
    )


def test_grid_floors_in_double_precision_and_drops_invalid_coordinates(run):
    coordinates = [("0.29", "-0.001"), ("90", "180"), ("90.01", "0"), ("NaN", "0")]
    readings = [reading(latitude=lat, longitude=lon) for lat, lon in coordinates]
    readings.append(reading("7", velocity=FREE, latitude="0.285", longitude="-0.01"))
    assert_same_rows(
        run("jam_grid_map", readings),
        [(28, -1, 1, 2, 1, 0.5, 2), (9000, 18000, 1, 1, 1, 1.0, 1)],
    )


def test_neighbour_overlap_uses_median_positions_and_only_common_slots(run):
    rows = [
        ("a", "08:00:00", JAM, "0"),
        ("a", "08:05:00", JAM, "0"),
        ("a", "08:10:00", JAM, "80"),
    ]
    rows += [
        ("b", "08:04:59", JAM, "0.004"),
        ("b", "08:05:00", FREE, "0.0048"),
        ("c", "08:00:00", JAM, "-0.0045"),
    ]
    readings = [
        reading(sensor, at(time_str), velocity, latitude=lat)
        for sensor, time_str, velocity, lat in rows
    ]
    assert_same_rows(
        run("neighbour_jam_overlap", readings),
        [("a", "b", 6_371_000 * math.radians(0.0044), 2, 1, 2)],
    )


def test_cross_validation_holds_out_each_year_and_predicts_one_half_for_unseen_values(
    run,
):
    readings = [reading(), reading(), reading(ts="2013-03-05 09:00:00", velocity=FREE)]
    seen_sets = ["month", "sensor_id"]
    unseen_sets = ["hour", "hour;weekday", "sensor_id;hour;weekday"]
    expected = [
        (name, *fold)
        for name in seen_sets
        for fold in [(2012, 2, (2 / 3) ** 2), (2013, 1, (3 / 4) ** 2)]
    ]
    expected += [
        (name, *fold)
        for name in unseen_sets
        for fold in [(2012, 2, 0.25), (2013, 1, 0.25)]
    ]
    assert_same_rows(run("compare_feature_sets", readings), expected)


def test_as_of_join_includes_revision_start_and_breaks_ties_by_highest_id(run):
    times = ["07:59:59.999999", "08:00:00", "09:00:00", "10:00:00"]
    rows = [
        (1, "08:00:00", "200"),
        (2, "08:00:00", "50"),
        (3, "09:00:00", "junk"),
        (4, "10:00:00", None),
    ]
    revisions = [
        (revision_id, time(time_str), "182", max_velocity)
        for revision_id, time_str, max_velocity in rows
    ]
    result_df = run(
        "label_as_of_revisions",
        [reading(ts=at(t)) for t in times],
        max_velocity_revisions=revisions,
    )
    expected = [(100.0, None, 0), (50.0, 2, 1), (50.0, 2, 1)]
    assert_same_rows(
        result_df, [("182", at(t), JAM, *values) for t, values in zip(times, expected)]
    )


def test_field_profile_distinguishes_null_from_empty_and_counts_code_points(run):
    values = [None, "", " ", "NaN", "😀" * 5, "-1", " 3 "]
    profile_df = run(
        "reading_field_profile",
        [reading(ts="junk", rainfall=value, latitude=None) for value in values],
    )
    expected = [
        ("rainfall", 1, 1, 2, 3, -1.0, 3.0, 1.0, 2.0, 5),
        ("latitude", 7, 0, 0, 0, *[None] * 5),
    ]
    assert_same_rows(profile_df.filter("field in ('rainfall', 'latitude')"), expected)


def test_audit_assigns_first_matching_status_per_sensor(run):
    limits = [
        ("unused", "n/a"),
        ("unusable", "0"),
        ("unusable", "NaN"),
        ("conflicting", "80"),
        ("conflicting", "20"),
    ]
    limits += [("repeated", "80"), ("repeated", "80.0"), ("ok", "30"), (None, "80")]
    readings = [
        reading(sensor)
        for sensor in ("missing", "unusable", "conflicting", "repeated", "ok", None)
    ]
    readings += [reading("ok", "junk", "30.1"), reading("ok", velocity="Infinity")]
    expected = {
        "unused": (0, 1, None, None),
        "missing": (1, 0, None, None),
        "unusable": (1, 2, None, None),
    }
    expected |= {
        "conflicting": (1, 2, 80.0, 0),
        "repeated": (1, 2, 80.0, 0),
        "ok": (3, 1, 30.0, 1),
    }
    audit_df = run("max_velocity_audit", readings, max_velocities=limits)
    assert_same_rows(
        audit_df, [(status, status, *metrics) for status, metrics in expected.items()]
    )


def test_conflict_detection_compares_parsed_timestamps_and_raw_field_strings(run):
    readings = [
        reading(rainfall=None),
        reading(ts=at("08:15:00.0"), rainfall=None),
        reading(rainfall=""),
    ]
    readings += [
        reading(velocity="30.0"),
        reading(velocity="NaN"),
        reading("0182"),
        reading(None),
        reading(None),
    ]
    assert_same_rows(
        run("conflicting_readings", readings),
        [("182", time("08:15:00"), 5, 4, 30.0, 30.0)],
    )


def test_outage_requires_gap_longer_than_15_minutes(run):
    times = ["08:00:00", "08:15:00", "08:15:00", "08:30:00.000001"]
    outages_df = run(
        "sensor_outages",
        [reading(ts=at(time_str), velocity=None) for time_str in times],
    )
    assert_same_rows(
        outages_df, [("182", time("08:15:00"), time("08:30:00.000001"), 900)]
    )


def test_main_position_breaks_ties_by_lowest_coordinates(run):
    rows = [
        ("08:00:00", "52.5", "13"),
        ("09:00:00", "52.50", "13.0"),
        ("07:00:00", "52.5", "12"),
    ]
    rows += [("07:00:00", "52.5", "12"), ("07:00:00", "91", "12")]
    readings = [
        reading(ts=at(time_str), latitude=lat, longitude=lon)
        for time_str, lat, lon in rows
    ]
    positions_df = run("sensor_positions", readings)
    expected = [("182", 52.5, 13.0, 2, time("08:00:00"), time("09:00:00"), False)]
    assert_same_rows(
        positions_df,
        [*expected, ("182", 52.5, 12.0, 2, time("07:00:00"), time("07:00:00"), True)],
    )


def test_hourly_mean_velocity_is_weighted_by_vehicle_count(run):
    rows = [
        ("08:00:00", "1", "30", "1"),
        ("08:04:59", "3", "70", "0.5"),
        ("08:59:59", "2", "0", "NaN"),
    ]
    rows.append(("09:00:00", "-1", "50", None))
    readings = [
        reading(ts=at(time_str), registration=n, velocity=v, completeness=c)
        for time_str, n, v, c in rows
    ]
    expected = [
        ("182", time("08:00:00"), 3, 2, 6.0, 60.0, 0.75),
        ("182", time("09:00:00"), 1, 1, 0.0, None, None),
    ]
    assert_same_rows(run("hourly_sensor_traffic", readings), expected)


def test_low_support_scores_are_smoothed_towards_base_rate(run):
    readings = [reading(), *[reading("7", velocity=FREE)] * 3]
    feed = [
        make_report(1, ts="2036-03-03 08:59:59"),
        make_report(2, ts=at("09:00:00")),
        make_report(3, sensor_id=None),
    ]
    scores_df = run(
        "stream_jam_scoring",
        readings,
        reading_feed=[*feed, make_report(4, sensor_id="7"), make_report(5, ts="junk")],
    )
    assert_same_rows(
        scores_df,
        [
            (1, "182", 1, 0.625),
            (2, "182", 0, 0.25),
            (3, None, 0, 0.25),
            (4, "7", 3, 0.0625),
        ],
    )


def test_incident_interval_is_start_inclusive_and_end_exclusive(run):
    rows = [
        ("08:00:00", "80"),
        ("08:10:00", "20"),
        ("08:20:00", "40"),
        ("08:30:00", "100"),
        ("09:00:00", "10"),
    ]
    intervals = [
        ("08:10:00", "08:30:00"),
        ("08:20:00", "08:20:01"),
        ("08:45:00", "23:00:00"),
        ("08:00:00", "08:00:00"),
    ]
    incidents = [
        (i, "182", None, time(start), time(end))
        for i, (start, end) in enumerate(intervals)
    ]
    incidents.append((4, "182", None, None, time("12:00:00")))
    impact_df = run(
        "incident_impact",
        [reading(ts=at(t), velocity=v) for t, v in rows],
        incident_log=incidents,
    )
    expected = [
        (0, 2, 30.0, 20.0, 2, 1 / 3),
        (1, 1, 40.0, 40.0, 1, 4 / 9),
        (2, 1, 10.0, 10.0, 0, None),
    ]
    expected += [(incident_id, 0, None, None, 0, None) for incident_id in (3, 4)]
    assert_same_rows(impact_df.drop("sensor_id", "kind"), expected)


def test_interpolates_15_minute_gap_across_year_boundary_but_not_20_minute_gap(run):
    rows = [
        ("2012-12-31 23:50:00", "50"),
        ("2012-12-31 23:54:59", "70"),
        ("2013-01-01 00:00:00", "0"),
    ]
    rows += [("2013-01-01 00:09:59", "30"), ("2013-01-01 00:25:00", "90")]
    series = (
        run("regular_speed_series", [reading(ts=ts, velocity=v) for ts, v in rows])
        .orderBy("slot_start")
        .collect()
    )
    expected = [(50, 2, 60.0), (55, 0, 50.0), (0, 0, 40.0), (5, 1, 30.0), (25, 1, 90.0)]
    assert [
        (row.slot_start.minute, row.n_readings, row.velocity) for row in series
    ] == expected
