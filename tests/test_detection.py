"""Boundary tests for the encounter detection rules."""

import math
from dataclasses import replace
from itertools import combinations, pairwise
from random import Random

import pytest

from skygap.detection import surroundings
from skygap.detection.airports import (
    join_airport_zones,
    exclude_airport_traffic,
    add_airport_zone_flag,
)
from skygap.detection.encounters import detect, detect_encounters_by_distance
from skygap.detection.interpolation import detect_interpolated_encounters
from skygap.detection.positions import (
    extract_airborne_fixes,
    extract_airborne_positions,
    trail_points,
)
from skygap.rules import DEFAULT_RULES, Rules
from skygap.schemas import (
    AIRPORT_SCHEMA,
    ENCOUNTER_SCHEMA,
    POSITION_FIX_COLUMNS,
    REPORT_SCHEMA,
)
from skygap.sources.tables import InputTables
from tests.builders import (
    POSITION_FIX_SCHEMA,
    BASE_EPOCH_S,
    make_airport,
    make_encounter,
    frame,
    great_circle_km,
    to_utc_datetime,
    make_trail_point,
    make_report,
    values,
)
from tests.comparison import assert_same_rows

POINT_FIELDS = ("lat", "lon", "pos_time", "alt")
FIRST_POINT = (1.5, 2.5, 3, 4)
TRAIL_CASES = {
    "whole points": (
        [1.5, 2.5, 3999, 4.9, 5, 6, -7999, -8.9],
        [FIRST_POINT, (5, 6, -7, -8)],
    ),
    "empty": ([], [(0, 0, 0, 0)]),
    "short of one point": ([1.5, 0], [(1.5, None, 0, 0)]),
    "one number over": ([1.5, 2.5, 3000, 4, 9], [FIRST_POINT, (9, 2.5, 3, 4)]),
    "three numbers over": (
        [1.5, 2.5, 3000, 0, 9, None, 7000],
        [(1.5, 2.5, 3, None), (9, None, 7, None)],
    ),
    "no readings": ([0, math.nan, -math.inf, None], [(None, None, None, None)]),
    "beyond 64 bits": ([95, -500, 1e22, 1e19], [(95, -500, None, None)]),
    "cut to zero": ([1, 1, 999, 0.5], [(1, 1, 0, 0)]),
}


@pytest.fixture(scope="module")
def no_airports(spark):
    return frame(spark, AIRPORT_SCHEMA, [])


@pytest.fixture(scope="module")
def trails(spark):
    return frame(
        spark,
        REPORT_SCHEMA,
        [make_report(name, trail) for name, (trail, _) in TRAIL_CASES.items()],
    )


def test_trails_explode_into_points(trails):
    expected = [
        (name, point_no, *point)
        for name, (_, points) in TRAIL_CASES.items()
        for point_no, point in enumerate(points)
    ]
    assert values(trail_points(trails), "icao", "point_no", *POINT_FIELDS) == expected


def test_whole_only_excludes_incomplete_points(trails):
    expected = [
        (name, *point)
        for name, (trail, points) in TRAIL_CASES.items()
        for point in points[: len(trail) // 4]
    ]
    assert (
        values(trail_points(trails, whole_only=True), "icao", *POINT_FIELDS) == expected
    )


def test_records_missing_required_fields_produce_no_points(spark):
    invalid_overrides = [
        {name: None}
        for name in ("icao", "reg", "alt", "lat", "lon", "pos_time_ms", "trail")
    ]
    invalid_overrides += [{"lat": math.nan}, {"lon": math.nan}]
    rows = [
        make_report("faulty", make_trail_point(1, 2, 3)) | override
        for override in invalid_overrides
    ] + [make_report("", make_trail_point(1, 2, 3), reg="", alt=0)]
    assert values(trail_points(frame(spark, REPORT_SCHEMA, rows)), "icao") == [""]


def test_points_are_deduplicated_before_altitude_filter(spark):
    rows = [
        make_report(
            "earlier in its trail",
            make_trail_point(9, 9, 1, alt=100) + make_trail_point(2, 2, 5),
        ),
        make_report("earlier in its trail", make_trail_point(3, 3, 5.9)),
        make_report("null callsign last", make_trail_point(4, 4, 5)),
        make_report("null callsign last", make_trail_point(5, 5, 5), callsign="ZZZ"),
        make_report("displaced", make_trail_point(6, 6, 5, alt=500)),
        make_report("displaced", make_trail_point(7, 7, 5, alt=501)),
        make_report("just airborne", make_trail_point(8, 8, 5, alt=501)),
    ]
    actual = values(
        extract_airborne_positions(frame(spark, REPORT_SCHEMA, rows + rows)),
        "icao",
        "lat",
    )
    assert sorted(actual) == [
        ("earlier in its trail", 3),
        ("just airborne", 8),
        ("null callsign last", 5),
    ]


@pytest.mark.parametrize("extra", [(), ("spd",)])
def test_column_pruning_selects_same_points(spark, awkward_dir, extra):
    reports_df = InputTables(spark, awkward_dir).aircraft_reports()
    columns = [*POSITION_FIX_COLUMNS, *extra]
    pruned_df = extract_airborne_positions(reports_df, columns=columns)
    assert_same_rows(
        values(pruned_df), values(extract_airborne_positions(reports_df), *columns)
    )


# Each case: (lat, lon, alt) of two aircraft, detected by bounding box, detected by great-circle distance.
PAIR_CASES = {
    "999 feet apart": ((10, 20, 5000), (10.001, 20, 5999), True, True),
    "1000 feet apart": ((10, 20, 5000), (10.001, 20, 4000), False, False),
    "just under 1 km": ((10, 20, 5000), (10.00899, 20, 5000), True, True),
    "just over 1 km": ((10, 20, 5000), (10.009, 20, 5000), False, False),
    "across the equator and longitude 0": (
        (-0.001, 0.001, 5000),
        (0.001, -0.001, 5000),
        True,
        True,
    ),
    "equal latitudes": ((10, 20, 5000), (10, 20.001, 5000), False, True),
    "outside the box far north": ((70, 20, 5000), (70.001, 20.02, 5000), False, True),
    "across longitude 180": (
        (10, 179.999, 5000),
        (10.001, -179.999, 5000),
        False,
        True,
    ),
    "across the pole": ((89.997, 20, 5000), (89.998, -160, 5000), False, True),
    "off the globe": ((95, 20, 5000), (95.001, 20, 5000), True, False),
}


@pytest.fixture(scope="module")
def pairs(spark):
    rows = [
        make_report(
            f"{side} {name}",
            make_trail_point(lat, lon, BASE_EPOCH_S + offset_s, alt),
            reg=name,
        )
        for offset_s, (name, case) in enumerate(PAIR_CASES.items())
        for side, (lat, lon, alt) in zip(("first", "second"), case)
    ]
    return frame(spark, REPORT_SCHEMA, rows)


def test_bounding_box_detection_boundaries(pairs, no_airports):
    encounters_df = detect(pairs, no_airports)
    assert encounters_df.columns == ENCOUNTER_SCHEMA.names
    assert sorted(values(encounters_df, "icao")) == sorted(
        f"first {name}" for name, case in PAIR_CASES.items() if case[2]
    )


def test_distance_detection_finds_pairs_missed_by_bounding_box(pairs, no_airports):
    actual = values(
        detect_encounters_by_distance(extract_airborne_fixes(pairs), no_airports),
        "icao",
        "missed",
    )
    assert sorted(actual) == sorted(
        (f"first {name}", not case[2]) for name, case in PAIR_CASES.items() if case[3]
    )


def test_thresholds_are_configurable_and_validated(pairs, no_airports):
    actual = values(
        detect(
            pairs,
            no_airports,
            rules=Rules(box_deg=0.05, vertical_ft=1001, horizontal_km=2),
        ),
        "reg",
    )
    assert {"1000 feet apart", "just over 1 km", "outside the box far north"} <= set(
        actual
    )
    with pytest.raises(ValueError, match="box_deg"):
        replace(DEFAULT_RULES, box_deg=0)


def test_records_in_different_scopes_are_not_paired(spark, no_airports):
    rows = [
        make_report("A", make_trail_point(10, 20, 5)),
        make_report(
            "B",
            make_trail_point(10.001, 20, 5),
            snapshot_ts=to_utc_datetime(BASE_EPOCH_S + 60),
        ),
    ]
    reports_df = frame(spark, REPORT_SCHEMA, rows)
    assert (
        detect(reports_df, no_airports).count(),
        detect(reports_df, no_airports, ["snapshot_ts"]).count(),
    ) == (1, 0)


def test_airport_zone_filter_flag_and_join_are_consistent(spark):
    airport_rows = [make_airport(1, 0.0, 0.0, 3000), make_airport(2, 0.0, 0.0, 3000)]
    airport_rows += [make_airport(3, 30.0, 30.0, None), make_airport(4, None, 0.0)]
    inside_zone = {"corner": (0.1, -0.1, 5000), "below the field": (0.0, 0.0, 600)}
    outside_zone = {
        "above": (0.0, 0.0, 5001),
        "beside": (-0.1001, 0.0, 4000),
        "no elevation": (30.0, 30.0, 600),
    }
    encounter_rows = [
        make_encounter(
            name, "B", lat=lat, lon=lon, alt=alt, lat2=0.0, lon2=0.0, alt2=4000
        )
        for name, (lat, lon, alt) in (inside_zone | outside_zone).items()
    ]
    encounters_df = frame(spark, ENCOUNTER_SCHEMA, encounter_rows)
    airports_df = frame(spark, AIRPORT_SCHEMA, airport_rows)
    assert sorted(
        values(exclude_airport_traffic(encounters_df, airports_df), "icao")
    ) == sorted(outside_zone)
    assert sorted(
        values(
            add_airport_zone_flag(encounters_df, airports_df, "there").filter("there"),
            "icao",
        )
    ) == sorted(inside_zone)
    heights = sorted(
        values(join_airport_zones(encounters_df, airports_df), "airport_id", "height")
    )
    assert heights == [(1, -2400), (1, 2000), (2, -2400), (2, 2000)]


def generate_crossing_tracks(rng, lat, lon):
    """Yield random tracks around a location, including unrealistic speeds and long reporting gaps."""
    for track_id in range(10):
        time, track = -100, []
        while time < 150:
            jitter_deg = rng.choice([0.004, 0.004, 0.02, 0.1, 0.9])
            position = min(lat + rng.uniform(-jitter_deg, jitter_deg), 90), min(
                lon + rng.uniform(-jitter_deg, jitter_deg), 180
            )
            track.append(
                (f"{lat}/{track_id}", time, *position, rng.randrange(4000, 6500))
            )
            time += rng.choice([1, 2, 7, 19, 30, 31])
        yield track


def test_interpolated_encounters_match_brute_force_interpolation(spark, no_airports):
    rng = Random(8)
    tracks = [
        track
        for centre in [(0, 0), (60, 179.99), (89.99, 5)]
        for track in generate_crossing_tracks(rng, *centre)
    ]
    positions_by_second = {}
    for track in tracks:
        resampled = [(*fix, False) for fix in track]
        for (icao, t0, *start), (_, t1, *end) in pairwise(track):
            if (
                t1 - t0 <= 30
                and abs(end[0] - start[0]) <= 1
                and abs(end[1] - start[1]) <= 1
            ):
                for t in range(t0 + 1, t1):
                    lat, lon, alt = (
                        a + (b - a) * (t - t0) / (t1 - t0) for a, b in zip(start, end)
                    )
                    resampled.append((icao, t, lat, lon, math.floor(alt), True))
        for icao, t, lat, lon, alt, is_interpolated in resampled:
            positions_by_second.setdefault(t, []).append(
                (lat, icao, lon, alt, is_interpolated)
            )
    expected = [
        (t, a[1], b[1], a[4], b[4])
        for t, positions in positions_by_second.items()
        for a, b in combinations(sorted(positions), 2)
        if abs(a[3] - b[3]) < 1000 and great_circle_km(a[0], a[2], b[0], b[2]) < 1
    ]
    encounters_df = detect_interpolated_encounters(
        frame(spark, POSITION_FIX_SCHEMA, [fix for track in tracks for fix in track]),
        no_airports,
    )
    assert len(expected) > 500
    assert sorted(
        values(encounters_df, "pos_time", "icao", "icao2", "added", "added2")
    ) == sorted(expected)


def test_staged_neighbour_search_matches_brute_force_in_dense_traffic(spark):
    rng = Random(9)
    positions = [
        (rng.gauss(10.07, stddev), rng.gauss(20.07, stddev))
        for stddev in [0.02] * 150 + [0.4] * 50
    ]
    rows = [
        make_report(f"A{n}", make_trail_point(lat, lon, BASE_EPOCH_S), lat=lat, lon=lon)
        for n, (lat, lon) in enumerate(positions)
    ]
    reports_df = frame(spark, REPORT_SCHEMA, rows)
    assert surroundings.choose_search_radii(
        frame(spark, REPORT_SCHEMA, rows[150:] + rows[:1] * 200)
    ) == [20_000]
    assert surroundings.choose_search_radii(reports_df) == [5000, 20_000]

    neighbours_df = surroundings.find_nearest_neighbours(
        extract_airborne_fixes(reports_df), [300, 5000, 20_000]
    )
    nearest_distances_m = [
        round(min(great_circle_km(*a, *b) for b in positions if b != a) * 1000)
        for a in positions
    ]
    expected = [
        (f"A{n}", 1, distance if distance <= 20_000 else None)
        for n, distance in enumerate(nearest_distances_m)
    ]
    assert sorted(values(neighbours_df, "icao", "positions", "distance_m")) == sorted(
        expected
    )
