"""Tests for the sort order, limits and options of map queries."""

import math
from random import Random

import pytest

from skygap.analysis import areas, pairs, views
from skygap.analysis.identities import build_identity_history
from skygap.plans.catalog import PLANS, build_reference_sql
from skygap.schemas import ENCOUNTER_SCHEMA, MAP_REQUEST_SCHEMA
from skygap.sources.tables import InputTables
from tests.builders import DAY_S, BASE_EPOCH_S, make_encounter, frame, values
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("pairs_near_point", ("distance", "icao", "icao2")),
        ("pairs_worldwide", ("distance", "icao", "icao2")),
        ("pairs_high_altitude", ("distance",)),
        ("pair_history", ("pos_time",)),
        ("report_table", ("distance_m",)),
    ],
)
def test_query_results_are_sorted(spark, awkward_dir, name, order):
    actual = values(PLANS[name](spark, awkward_dir), *order)
    assert actual and actual == sorted(actual)


def test_pairs_near_point_returns_closest_pairs_within_inclusive_bounds(spark):
    rows = [
        make_encounter("corner", "B", BASE_EPOCH_S, 0.3, lat=11.0, lon=19.0),
        make_encounter("corner", "B", BASE_EPOCH_S, 0.0, lat=11.000001),
        make_encounter("last second", "B", BASE_EPOCH_S + DAY_S - 1, 0.2),
        make_encounter("last second", "B", BASE_EPOCH_S + 1, 0.9),
        make_encounter("next day", "B", BASE_EPOCH_S + DAY_S, 0.1),
        make_encounter("third", "B", BASE_EPOCH_S, 0.4),
    ]
    result_df = pairs.get_pairs_near_point(
        frame(spark, ENCOUNTER_SCHEMA, rows), 10.0, 20.0, "2017-1-1", limit=2
    )
    assert values(result_df, "icao", "distance", "num_points") == [
        ("last second", 0.2, 2),
        ("corner", 0.3, 1),
    ]


@pytest.mark.parametrize(
    ("lat", "day"), [(math.nan, "all"), (0.0, "2019-2-29"), (0.0, "ALL"), (0.0, None)]
)
def test_pairs_near_point_rejects_invalid_arguments(spark, lat, day):
    with pytest.raises(ValueError):
        pairs.get_pairs_near_point(frame(spark, ENCOUNTER_SCHEMA, []), lat, 0.0, day)


def test_pair_history_and_identifier_filter_default_to_exact_match(spark):
    encounters = frame(
        spark,
        ENCOUNTER_SCHEMA,
        [
            make_encounter("A", "B", 2),
            make_encounter("B", "A", 1),
            make_encounter(" a", "C", 3),
        ],
    )
    assert values(pairs.get_pair_history(encounters, "A", "B"), "pos_time") == [2]
    assert values(
        pairs.get_pair_history(encounters, "A", "B", both_orders=True), "pos_time"
    ) == [1, 2]
    assert values(pairs.filter_by_identifier(encounters, "A"), "pos_time") == [2, 1]
    assert values(
        pairs.filter_by_identifier(encounters, "a ", forgiving=True), "pos_time"
    ) == [2, 1, 3]
    assert values(pairs.filter_by_identifier(encounters, "' OR ''='"), "pos_time") == []


def test_views_accept_unaggregated_encounters(spark):
    encounters = frame(
        spark, ENCOUNTER_SCHEMA, [make_encounter("A", "B", callsign2="CALL")]
    )
    assert values(
        views.markers(encounters, "Asia/Tokyo"),
        "icao",
        "icao2",
        "title",
        "color",
        "time_text",
    ) == [
        ("A", "B", "R-A", "blue", "1/1/17 09:00:00"),
        ("B", "A", "CALL", "red", None),
    ]
    report = views.report(encounters, profile_url="id=", link_by="icao")
    assert values(report, "link", "link2", "num_points", "pairs_found") == [
        ("id=A", "id=B", None, 1)
    ]


@pytest.mark.parametrize("limit", [25, 10_000])
def test_area_requests_match_full_scan(spark, limit):
    rng, encounters = Random(11), []
    for i in range(500):
        lat = rng.gauss(0, 0.8)
        lon = rng.gauss(0, 0.8)
        stddev = rng.choice([0, 0.03, 0.2, 1])
        for _ in range(rng.choice([1, 1, 4, 9])):
            position = {
                "lat": round(rng.gauss(lat, stddev), 2),
                "lon": round(rng.gauss(lon, stddev), 2),
            }
            distance = round(rng.random() ** 2, 3)
            encounters.append(
                make_encounter(
                    f"A{i}",
                    "B",
                    BASE_EPOCH_S + rng.choice([0, DAY_S]),
                    distance,
                    **position,
                )
            )
    area_requests = [
        {"request_id": i, "kind": "area", "day_text": rng.choice(["all", "2017-01-01"])}
        | {
            axis: round(rng.uniform(-3, 3), rng.choice([0, 2]))
            for axis in ("lat", "lon")
        }
        for i in range(400)
    ]

    def compute_expected(area_request):
        matches = [
            (row["distance"], row["icao"])
            for row in encounters
            if all(
                area_request[axis] - 1 <= row[axis] <= area_request[axis] + 1
                for axis in ("lat", "lon")
            )
            and (area_request["day_text"] == "all" or row["pos_time"] == BASE_EPOCH_S)
        ]
        return (
            area_request["request_id"],
            min(limit, len({icao for _, icao in matches})),
            *min(matches, default=(None, None)),
        )

    result_df = areas.answer_area_requests(
        frame(spark, MAP_REQUEST_SCHEMA, area_requests),
        frame(spark, ENCOUNTER_SCHEMA, encounters),
        limit,
        sparse_rows=8,
    )
    assert sorted(
        values(result_df, "request_id", "pairs_found", "distance", "icao")
    ) == list(map(compute_expected, area_requests))


@pytest.mark.parametrize("group_rows", [70, 200_000])
def test_area_requests_are_exact_at_boundaries_regardless_of_tile_partitioning(
    spark, monkeypatch, group_rows
):
    monkeypatch.setattr("skygap.operators.quadrants.GROUP_ROWS", group_rows)
    rng = Random(12)
    boundary_values = [
        -1.0,
        -1e-20,
        -0.0,
        0.1,
        1.0,
        1.1,
        2.0,
        2.0 + 2**-51,
        1 - 2**-53,
        3.0,
        2.0**53,
        2.0**53 + 2,
        1e300,
    ]

    def sample_position():
        return {
            axis: rng.choice([rng.choice(boundary_values), rng.uniform(-1, 3)])
            for axis in ("lat", "lon")
        }

    addresses = [f"A{i % 60}" for i in range(200)] + ["Ä"] * 150
    encounters = [
        make_encounter(
            icao, "B", BASE_EPOCH_S, rng.randrange(20) / 20, **sample_position()
        )
        for icao in addresses
    ]
    area_requests = [
        {"request_id": i, "kind": "area", "day_text": "all"} | sample_position()
        for i in range(500)
    ]

    def compute_expected(area_request):
        matches = [
            (row["distance"], row["icao"])
            for row in encounters
            if all(
                area_request[axis] - 1 <= row[axis] <= area_request[axis] + 1
                for axis in ("lat", "lon")
            )
        ]
        return (
            area_request["request_id"],
            len({icao for _, icao in matches}),
            *min(matches, default=(None, None)),
        )

    result_df = areas.answer_area_requests(
        frame(spark, MAP_REQUEST_SCHEMA, area_requests),
        frame(spark, ENCOUNTER_SCHEMA, encounters),
        sparse_rows=2,
    )
    assert sorted(
        values(result_df, "request_id", "pairs_found", "distance", "icao")
    ) == list(map(compute_expected, area_requests))


def test_identity_history_is_independent_of_block_size(spark, awkward_dir):
    history = build_identity_history(
        InputTables(spark, awkward_dir).aircraft_reports(), block_s=240
    )
    assert_matches_sql(
        history, build_reference_sql("aircraft_identity_history"), awkward_dir
    )
