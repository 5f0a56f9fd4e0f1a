"""Boundary tests that run plans on small inputs and compare against hand-computed results."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from skygap import schemas
from skygap.plans.catalog import PLANS
from tests.builders import (
    DAY_S,
    BASE_EPOCH_S,
    make_airport,
    make_delivery,
    make_encounter,
    to_utc_datetime,
    make_encounter_reports,
    make_trail_point,
    make_report,
    values,
)
from tests.comparison import assert_same_rows

FIRST, SECOND = date(2017, 1, 1), date(2017, 1, 2)
# A thousandth of a degree of latitude, in km.
KM_PER_MILLIDEGREE = math.radians(6372.8) / 1000
TABLES = {
    "log": ("encounter_log", schemas.ENCOUNTER_SCHEMA),
    "reports": ("aircraft_reports", schemas.REPORT_SCHEMA),
    "files": ("snapshot_files", schemas.SNAPSHOT_FILE_SCHEMA),
    "airports": ("airports", schemas.AIRPORT_SCHEMA),
    "requests": ("map_requests", schemas.MAP_REQUEST_SCHEMA),
}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a plan on the given rows and asserts its result. Other tables are empty."""

    def assert_plan_result(plan_name, expected, columns="", where="true", **input_rows):
        for key, (table_name, schema) in TABLES.items():
            arrow_table = pa.Table.from_pylist(
                input_rows.get(key, []), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        assert_same_rows(
            values(
                PLANS[plan_name](spark, str(tmp_path)).where(where), *columns.split()
            ),
            expected,
        )

    return assert_plan_result


def make_position_report(icao, *seconds, lat=10.0, alt=5000, **overrides):
    return make_report(
        icao,
        [
            value
            for second in seconds
            for value in make_trail_point(lat, 20.0, second, alt)
        ],
        **overrides,
    )


def with_snapshot_minute(minute, record):
    return record | {"snapshot_ts": to_utc_datetime(BASE_EPOCH_S + 60 * minute)}


def test_episode_splits_on_gap_over_60_seconds(check):
    log = [
        make_encounter("A", "B", -1, 0.2),
        make_encounter("B", "A", 59, 0.2, alt_diff=7),
        make_encounter("A", "B", 120),
    ]
    expected = [
        ("A", "B", -1, 59, 2, 0.2, 7, -1),
        ("A", "B", 120, 120, 1, 0.5, 100, 120),
    ]
    check("encounter_episodes", expected, log=log * 2)


def test_angles_of_45_and_135_are_classified_as_crossing(check):
    cases = [
        (350.0, 34.9, 44.9, "same_direction"),
        (0.0, 44.96, 45.0, "crossing"),
        (225.0, 0.0, 135.0, "crossing"),
    ]
    cases += [(0.0, 135.1, 135.1, "head_on"), (math.nan, 0.0, None, "unknown")]
    log = [
        make_encounter("A", "B", n * 100, trak=a, trak2=b, spd=0.0, spd2=250.0)
        for n, (a, b, _, _) in enumerate(cases)
    ]
    expected = [(angle, angle and 250.0, course) for _, _, angle, course in cases]
    check("episode_geometry", expected, "angle relative_speed course", log=log)


def test_callsign_is_forward_filled_for_at_most_600_seconds(check):
    reports = [
        *make_encounter_reports(1000),
        make_position_report("A", 400, callsign="FRESH"),
        make_position_report("B", 399, 1001, callsign="STALE"),
    ]
    check(
        "fill_missing_callsigns",
        [("A", "B", 1000, "FRESH", 600, "R-B", None)],
        reports=reports,
    )


def test_hotspots_require_three_pairs_and_wrap_at_antimeridian(check):
    cells = [(0.0, 179.9, "BCD"), (0.125, -180.0, "BCD"), (0.0, -179.75, "BCD")]
    cells += [(0.0, -179.8, "BC"), (0.0, 180.0, "BCD")]
    log = [
        make_encounter("A", other_icao, lat=lat, lon=lon)
        for lat, lon, other_icaos in cells
        for other_icao in other_icaos
    ]
    log.append(make_encounter("B", "A", lat=0.0, lon=-179.8))
    expected = [
        (0, 1439, 3, 0, 1439, 2),
        (1, -1440, 3, 0, 1439, 2),
        (0, -1438, 3, 0, -1438, 1),
    ]
    check("encounter_hotspots", expected, log=log)


def test_tied_aircraft_share_rank_and_next_rank_is_skipped(check):
    log = [
        make_encounter("A", "B", 1),
        make_encounter("C", "B", 1, 0.1),
        make_encounter("C", "D", 2, reg="NEW"),
    ]
    expected = [("B", "R-B", 2, 1, 0.1, 1), ("C", "NEW", 2, 2, 0.1, 1)]
    expected += [("A", "R-A", 1, 1, 0.5, 3), ("D", "R-D", 1, 1, 0.5, 3)]
    check("aircraft_encounter_ranking", expected, log=log)


ENCOUNTER_EDGES = [
    make_encounter(*edge)
    for edge in [
        ("C", "B", 1, 0.1),
        ("B", "A", 1),
        ("A", "B", 1),
        ("D", "E", 2),
        ("E", "F", 3),
    ]
]
ENCOUNTER_EDGES += [
    make_encounter("000000", other_icao, second, 0.0)
    for other_icao in "AD"
    for second in (1, 2)
]


def test_shared_address_is_excluded_from_aircraft_groups(check):
    check(
        "aircraft_groups",
        [(icao, min_icao, 3) for icao, min_icao in zip("ABCDEF", "AAADDD")],
        log=ENCOUNTER_EDGES,
    )


def test_event_requires_three_aircraft_in_same_second(check):
    check(
        "multi_aircraft_events",
        [(1, "A", ["A", "B", "C"], 3, 2, 0.1)],
        log=ENCOUNTER_EDGES,
    )


def test_pair_summary_ignores_pair_order(check):
    log = [
        make_encounter(*row)
        for row in [
            ("A", "B", DAY_S, 0.1),
            ("B", "A", DAY_S - 1, 0.1),
            ("A", "B", DAY_S),
            ("a", "B", 5),
        ]
    ]
    check(
        "undirected_pair_summary",
        [("A", "B", 3, 2, 2, 2, 0.1, DAY_S - 1), ("B", "a", 1, 1, 1, 1, 0.5, 5)],
        log=log,
    )


def test_rollup_flags_altitude_above_18000_feet_and_groups_null_type(check):
    log = [make_encounter("A", "B", alt=18_000)] * 2 + [
        make_encounter("A", "B", BASE_EPOCH_S + 1, 0.1, alt=18_001, ac_type="X")
    ]
    low_metrics = (2, 1, 1, 0.5)
    high_metrics = (1, 1, 1, 0.1)
    expected = [
        (5, None, False, None, *low_metrics),
        (5, None, True, None, *high_metrics),
        (6, None, None, None, *low_metrics),
    ]
    expected += [
        (6, None, None, "X", *high_metrics),
        (7, None, None, None, 3, 2, 1, 0.1),
        (3, FIRST, None, None, 3, 2, 1, 0.1),
    ]
    check("encounter_rollup", expected, where="totals IN (3, 5, 6, 7)", log=log)


def test_nearest_airport_is_found_across_antimeridian(check):
    log = [
        make_encounter("A", "B", lat=0.0, lon=179.9995),
        make_encounter("C", "D", lat=95.0),
    ]
    airports = [
        make_airport(3, 0.0, -179.9995),
        make_airport(2, 0.0, -179.9995, 40),
        make_airport(1, 0.0, 179.998),
    ]
    expected = [("A", "B", 2, "X2", 111, 4960), ("C", "D", None, None, None, None)]
    check("nearest_airport_per_pair", expected, log=log, airports=airports)


def test_returns_ten_closest_pairs_per_cell(check):
    log = [make_encounter(icao, "Z", lat=-0.5) for icao in "KJIHGFEDCBAA"] + [
        make_encounter("K", "Z", lat=0.0)
    ]
    expected = [
        (-1, rank, icao, 1 + (icao == "A")) for rank, icao in enumerate("ABCDEFGHIJ", 1)
    ] + [(0, 1, "K", 1)]
    check("closest_pairs_per_cell", expected, "cell_lat place icao num_points", log=log)


def test_tiles_end_at_latitude_85_and_include_longitude_180(check):
    log = [
        make_encounter("A", "B", lat=lat, lon=lon)
        for lat, lon in [(85.0, 180.0), (-85.0, -180.0), (85.001, 0.0)]
    ]
    expected = [
        (0, 0, 0, 2, 1),
        (1, 1, 0, 1, 1),
        (1, 0, 1, 1, 1),
        (12, 4095, 6, 1, 1),
        (12, 0, 4089, 1, 1),
    ]
    check(
        "encounter_map_tiles",
        expected,
        "zoom tile_x tile_y num_points pairs",
        "zoom NOT BETWEEN 2 AND 11",
        log=log,
    )


def test_clicks_on_either_marker_resolve_to_same_pair(check):
    clicks = [
        (1, "A", "B", None),
        (1, "A", "B", None),
        (2, "B", "A", True),
        (3, "B", None, False),
    ]
    requests = [
        dict(zip(("request_id", "icao", "icao2", "is_other"), click), kind="history")
        for click in clicks
    ]
    log = [make_encounter("A", "B")] * 2 + [make_encounter("B", "A")]
    check(
        "marker_click_histories",
        [("A", "B", 2)] * 2,
        "icao icao2 requests",
        log=log,
        requests=requests,
    )


def test_lookup_counts_each_row_once_and_normalises_only_case_and_spaces(check):
    log = [
        make_encounter("AB", "C", 5, callsign="AB"),
        make_encounter("D", "E", 9, 0.1, reg2=" ab"),
        make_encounter("F", "", 7),
    ]
    terms = ["AB", "aB ", "A%", "", None]
    requests = [
        {"request_id": request_id, "kind": "lookup", "term": term}
        for request_id, term in enumerate(terms)
    ]
    no_exact_match = 0, None, None
    expected = [
        (0, 1, 5, 0.5, 2),
        (1, *no_exact_match, 2),
        (2, *no_exact_match, 0),
        (3, 1, 7, 0.5, 1),
        (4, *no_exact_match, 0),
    ]
    check("serve_lookup_requests", expected, log=log, requests=requests)


def test_position_jump_requires_over_1_km_or_300_feet_per_second(check):
    reports = [make_position_report(icao, 100) for icao in "ABCD"] + [
        make_position_report("A", 101, alt=5600),
        make_position_report("B", 101, alt=5601),
    ]
    reports += [
        make_position_report("C", 101, lat=10.0179),
        make_position_report("D", 101, lat=10.018),
    ]
    check(
        "position_jumps",
        [("B", 101, 100, 0.0, 601), ("D", 101, 100, 18 * KM_PER_MILLIDEGREE, 0)],
        reports=reports,
    )


def test_doubtful_encounters_are_flagged_for_each_reason(check):
    reports = [
        *make_encounter_reports(100),
        *make_encounter_reports(200, "000000"),
        *(record | {"reg": "ONE"} for record in make_encounter_reports(300)),
    ]
    reports += [
        *(record | {"reg": ""} for record in make_encounter_reports(400)),
        *make_encounter_reports(500),
        make_position_report("B", 499, lat=11.0),
    ]
    expected = [
        (200, True, False, False),
        (300, False, True, False),
        (500, False, False, True),
    ]
    check(
        "doubtful_encounters",
        expected,
        "pos_time shared_address same_registration after_jump",
        reports=reports,
    )


def test_flight_leg_splits_on_gap_over_600_seconds(check):
    reports = [
        *make_encounter_reports(DAY_S - 1),
        make_position_report("A", DAY_S + 599, DAY_S + 1200, lat=10.002, alt=6000),
    ]
    expected = [
        ("A", DAY_S - 1, DAY_S + 599, 2, 6000, 2 * KM_PER_MILLIDEGREE, 1),
        ("A", DAY_S + 1200, DAY_S + 1200, 1, 6000, 0.0, 0),
    ]
    check("flight_legs", expected, where="icao = 'A'", reports=reports)


def test_tracks_include_positions_within_60_seconds_of_encounter(check):
    reports = [
        *make_encounter_reports(1000),
        make_position_report("A", 939, 940),
        make_position_report("B", 1060, 1061),
        make_position_report("C", 1001),
    ]
    expected = [
        ("A", 940, False),
        ("A", 1000, True),
        ("B", 1000, True),
        ("B", 1060, False),
    ]
    check("encounter_tracks", expected, "icao pos_time in_encounter", reports=reports)


def test_position_in_multiple_encounters_counts_once_in_its_own_group(check):
    reports = [
        make_position_report("A", 1, 2, lat=9.999, alt=18_000),
        make_position_report("B", 1, alt=18_000),
    ]
    reports.append(make_position_report("C", 1, lat=10.001, alt=18_001))
    expected = [
        (9, 20, False, 2, 1, 1, 0.5),
        (10, 20, False, 1, 1, 1, 1.0),
        (10, 20, True, 1, 1, 1, 1.0),
    ]
    check("encounter_rate_by_cell", expected, reports=reports)


def test_address_conflict_requires_spread_over_one_degree_or_two_registrations(check):
    reports = [
        make_report("A", None),
        make_report("A", None, lat=11.0, reg=""),
        make_report("B", None),
        make_report("B", None, lat=11.001),
    ]
    reports += [
        make_report("C", None),
        *(with_snapshot_minute(1, make_report("C", None, reg=reg)) for reg in "XYY"),
    ]
    expected = [
        ("B", 1, 1, to_utc_datetime(BASE_EPOCH_S), 1),
        ("C", 2, 1, to_utc_datetime(BASE_EPOCH_S + 60), 2),
    ]
    check("shared_addresses", expected, reports=reports)


def test_recurring_identity_starts_new_validity_interval(check):
    observations = [
        (0, "X"),
        (0, "Y"),
        (9000, "X"),
        (9001, ""),
        (9002, "Y"),
        (9003, "X"),
    ]
    first_ts, second_ts, third_ts = (
        to_utc_datetime(BASE_EPOCH_S + 60 * minute) for minute in (0, 9002, 9003)
    )
    expected = [
        (first_ts, second_ts, "X", 2),
        (second_ts, third_ts, "Y", 1),
        (third_ts, None, "X", 1),
    ]
    reports = [
        with_snapshot_minute(minute, make_report("A", None, callsign=callsign))
        for minute, callsign in observations
    ]
    check(
        "aircraft_identity_history",
        expected,
        "valid_from valid_to callsign snapshots",
        reports=reports,
    )


def test_detection_funnel_counts_remaining_rows_at_each_stage(check):
    reports = [
        make_report(None, []),
        *make_encounter_reports(1),
        make_position_report("A", 1),
        make_position_report("E", 1, lat=0.0),
        make_position_report("F", 1, alt=500),
    ]
    reports += [
        make_position_report("A", 2),
        make_report("B", make_trail_point(10.009, 20.009, 2)),
    ]
    reports += [
        make_position_report("A", 3, alt=501),
        make_position_report("B", 3, lat=10.001, alt=1500),
    ]
    expected = list(enumerate([10, 9, 9, 8, 7, 6, 3, 2, 1], 1))
    check(
        "detection_funnel",
        expected,
        "stage_no row_count",
        reports=reports,
        airports=[make_airport(1, 10.0, 20.0)],
    )


def test_snapshot_overlap_counts_duplicated_and_missed_seconds(check):
    reports = [
        with_snapshot_minute(minute, record)
        for minute in (0, 1, 2)
        for record in make_encounter_reports(1)
    ]
    reports += [
        with_snapshot_minute(minute, record)
        for minute, record in enumerate(make_encounter_reports(2))
    ]
    check("snapshot_overlap_inflation", [("A", "B", 3, 1, 2, 1)], reports=reports)


def test_sweep_thresholds_are_exclusive(check):
    thresholds_m = (150, 500, 1000, 2000, 5000)
    thresholds_ft = (100, 500, 1000, 2000)
    separations = [
        (threshold + offset, 0) for threshold in thresholds_m for offset in (-0.5, 0.5)
    ]
    separations += [
        (1, threshold + offset) for threshold in thresholds_ft for offset in (-1, 0)
    ]
    reports = [make_position_report("A", *range(1, len(separations) + 1))]
    reports += [
        make_position_report(
            "B", n, lat=10 + m / KM_PER_MILLIDEGREE / 1e6, alt=5000 + ft
        )
        for n, (m, ft) in enumerate(separations, 1)
    ]
    expected = [
        (m, ft, 2 * i + 2 * j + 2, 1, 2)
        for i, m in enumerate(thresholds_m)
        for j, ft in enumerate(thresholds_ft)
    ]
    check("threshold_sweep", expected, reports=reports)


def test_projected_conflict_is_within_60_seconds_and_under_1000_feet(check):
    cases = [(59.9, 0.2, 999), (60.1, 0.2, 0), (30, 0.2, 1000)]
    cases += [(4.9, 0.2, 0), (5.1, 0.2, 0), (49.9, 0.4, 0), (50.1, 0.4, 0)]
    reports = []
    for second, (lookahead_s, km_per_s, alt_diff_ft) in enumerate(cases, 1):
        reports.append(
            make_position_report(
                "A", second, alt=3999, trak=0.0, spd=km_per_s * 3600 / 1.852
            )
        )
        reports.append(
            make_position_report(
                "B",
                second,
                lat=10 + lookahead_s * km_per_s / 111.2,
                alt=3999 + alt_diff_ft,
                trak=0.0,
                spd=0.0,
            )
        )
    check(
        "projected_conflicts",
        [(1, 59.9), (5, 5.1), (6, 49.9)],
        "pos_time seconds_to_go",
        reports=reports,
    )


def test_audit_flags_points_after_snapshot_or_over_300_seconds_before_it(check):
    reports = [
        make_position_report(
            "A", *(BASE_EPOCH_S + offset for offset in (-301, -300, 0, 1))
        ),
        make_position_report("A", 1, lat=0.0),
    ]
    reports += [make_report("A", trail) for trail in (None, [], [1.0])]
    check(
        "trail_fault_audit",
        [(to_utc_datetime(BASE_EPOCH_S), 5, 1, 1, 1, 5, 1, 2)],
        reports=reports,
    )


# The malformed file contents and names are synthetic test data.
FILES = [
    make_delivery(1, BASE_EPOCH_S, "{"),
    make_delivery(
        2,
        BASE_EPOCH_S,
        '{"acList": [{"Alt": 1, "alt": "x"}, {"Alt": null}]}',
        arrived_at=to_utc_datetime(BASE_EPOCH_S + 600),
    ),
    make_delivery(
        3,
        BASE_EPOCH_S,
        '{"acList": [{"Alt": [1]}]}',
        arrived_at=to_utc_datetime(BASE_EPOCH_S + 601),
    ),
    make_delivery(4, BASE_EPOCH_S + 60, "{}"),
    make_delivery(
        5, BASE_EPOCH_S + DAY_S, [], file_path="2017-01-01/2017-01-01-2400Z.json"
    ),
    make_delivery(6, BASE_EPOCH_S + DAY_S, [], file_path="stray.json"),
]


def test_minute_coverage_is_ok_broken_or_missing(check):
    expected = [(3, 2, 1, "ok"), (1, 0, 0, "broken")] + [(0, 0, 0, "missing")] * 1438
    check(
        "snapshot_minute_coverage",
        expected,
        "files ok_files ok_feeds coverage",
        files=FILES,
    )


def test_misnamed_files_count_as_invalid_and_delays_over_600_seconds_as_late(check):
    check(
        "feed_delivery_report",
        [(1, FIRST, 5, 3, 1, 2, 1, 601.0), (1, SECOND, 1, 1, 0, 0, 0, None)],
        files=FILES,
    )


def test_feed_report_totals_reconcile_with_file_status(spark, large_dir):
    totals = values(
        PLANS["feed_delivery_report"](spark, large_dir),
        "sum(files)",
        "sum(broken_files)",
    )
    assert totals == values(
        PLANS["snapshot_file_status"](spark, large_dir),
        "count(*)",
        "count_if(status != 'ok')",
    )


def test_fields_are_profiled_by_case_sensitive_name_and_json_type(check):
    check(
        "snapshot_field_profile",
        [("Alt", 3, 1, 1, 0, 1, 0), ("alt", 1, 0, 0, 1, 0, 1)],
        files=FILES,
    )
