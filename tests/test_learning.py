"""Tests for model accuracy on held-out rows and on synthetic traffic with known ground truth."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from skygap.analysis.identities import find_conflicting_addresses
from skygap.detection import shared
from skygap.detection.encounters import detect, detect_encounters_from_positions
from skygap.learning import (
    aircraft_types,
    corridors,
    episode_kinds,
    manoeuvres,
    motion,
    verdicts,
)
from skygap.operators.timeline import BLOCK_S
from skygap.plans.catalog import PLANS, has_sql, build_reference_sql
from skygap.schemas import (
    AIRPORT_SCHEMA,
    ENCOUNTER_SCHEMA,
    PAIR_REVIEW_SCHEMA,
    REPORT_SCHEMA,
)
from skygap.sources.tables import InputTables
from tests.builders import (
    POSITION_FIX_SCHEMA,
    BASE_EPOCH_S,
    make_airport,
    make_encounter,
    frame,
    to_utc_datetime,
    make_trail_point,
    make_report,
    values,
)
from tests.comparison import to_tuples, run_sql

KNOTS_PER_DEGREE_PER_SECOND = 111.2 / 1.852 * 3600


@pytest.mark.parametrize("name", [name for name in PLANS if not has_sql(name)])
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert values(PLANS[name](spark, empty_dir)) == []


def test_verdict_accuracy_on_held_out_reviews(spark, large_dir, warehouse):
    inputs = InputTables(spark, large_dir)
    predictions_df = verdicts.classify_pair_days(
        inputs.encounter_log(), inputs.pair_reviews(), warehouse
    )
    predictions = {row[:3]: row[3:] for row in values(predictions_df)}
    pair_days = run_sql(
        f"SELECT DISTINCT icao_a, icao_b, utc_day FROM ({build_reference_sql('unordered_log')})",
        large_dir,
    )
    assert predictions_df.count() == len(predictions) and set(predictions) == set(
        to_tuples(pair_days)
    )
    assert all(0.25 <= confidence <= 1 for _, _, confidence in predictions.values())

    sql = "SELECT least(icao, icao2), greatest(icao, icao2), utc_day, review_id, verdict FROM pair_reviews"
    reviews = [
        (row[:3], *row[3:])
        for row in to_tuples(run_sql(sql, large_dir))
        if row[:3] in predictions and row[4]
    ]
    held_out = {pair_day for pair_day, review_id, _ in reviews if review_id % 5 == 0}
    assert held_out == {
        pair_day for pair_day, prediction in predictions.items() if prediction[0]
    }
    is_correct = [
        predictions[pair_day][1] == verdict
        for pair_day, _, verdict in reviews
        if pair_day in held_out
    ]
    assert len(is_correct) >= 200 and np.mean(is_correct) >= 0.8
    assert values(warehouse.read("model_scores"), "accuracy") == [
        pytest.approx(np.mean(is_correct))
    ]


@pytest.mark.parametrize(
    ("review_id", "expected"), [(5, (None, None)), (1, ("echo", 1.0))]
)
def test_verdicts_with_zero_or_one_training_example(
    spark, warehouse, review_id, expected
):
    encounters = frame(
        spark,
        ENCOUNTER_SCHEMA,
        [
            make_encounter("A", "B", spd=math.nan),
            make_encounter("C", "D", trak=math.inf),
        ],
    )
    reviews = frame(
        spark,
        PAIR_REVIEW_SCHEMA,
        [(review_id, "B", "A", to_utc_datetime(BASE_EPOCH_S).date(), "echo")],
    )
    assert (
        values(
            verdicts.classify_pair_days(encounters, reviews, warehouse),
            "predicted",
            "confidence",
        )
        == [expected] * 2
    )


def test_aircraft_type_accuracy_on_held_out_addresses(spark, large_dir, warehouse):
    edge_cases = [
        make_report("MUTE", None, alt=None),
        *(
            make_report("TWO", [math.nan], spd=math.inf, ac_type=ac_type)
            for ac_type in "XY"
        ),
    ]
    records = (
        InputTables(spark, large_dir)
        .aircraft_reports()
        .unionByName(frame(spark, REPORT_SCHEMA, edge_cases))
    )
    predictions = values(aircraft_types.predict_aircraft_types(records, warehouse))
    assert Counter(row[0] for row in predictions) == Counter(
        set(values(records, "icao")) - {None, "000000"}
    )
    assert [row[1] for row in predictions if row[0] in ("MUTE", "TWO")] == [None, None]
    assert all(
        held_out == icao.endswith(("D", "E", "F"))
        for icao, _, held_out, _ in predictions
    )
    assert {row[3] for row in predictions} <= {
        label
        for _, label, held_out, _ in predictions
        if label is not None and not held_out
    }
    is_correct = [
        predicted == label
        for _, label, held_out, predicted in predictions
        if held_out and label is not None
    ]
    assert len(is_correct) >= 200 and np.mean(is_correct) >= 0.7
    assert values(warehouse.read("model_scores"), "accuracy") == [
        pytest.approx(np.mean(is_correct))
    ]


@pytest.mark.parametrize("tables", ["small_dir", "large_dir"])
def test_clusters_converge_and_explain_half_of_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = values(PLANS["cluster_episodes"](spark, data_dir))
    episodes = to_tuples(run_sql(build_reference_sql("encounter_episodes"), data_dir))
    assert sorted(row[:3] for row in rows) == sorted(row[:3] for row in episodes)

    features = np.array([(math.log1p(row[3]), row[4], row[5]) for row in rows])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids = np.array([row[6] for row in rows])
    assert set(cluster_ids) == {0, 1, 2, 3}
    squared_distances = np.array(
        [
            ((scaled - scaled[cluster_ids == cluster_id].mean(axis=0)) ** 2).sum(axis=1)
            for cluster_id in range(4)
        ]
    )
    assert np.mean(squared_distances.argmin(axis=0) == cluster_ids) >= 0.95
    assert (
        squared_distances[cluster_ids, np.arange(len(cluster_ids))].sum()
        <= (scaled**2).sum() / 2
    )


def test_identical_episodes_get_same_cluster(spark):
    schema = "icao_a string, icao_b string, start_time long, end_time long, min_distance double, min_alt_diff long"
    episodes = frame(
        spark, schema, [("A", "B", start, start + 9, 0.5, 100) for start in range(5)]
    )
    assert values(episode_kinds.cluster(episodes), "cluster_no") == [0] * 5


def make_northbound_reports(icao, reg, lat, lon, speed, minutes):
    """Yield one report per minute, moving north at ``speed`` degrees per second; ``origin`` identifies the aircraft."""
    for minute in minutes:
        seconds = range(minute * 60 - 50, minute * 60 + 1, 10)
        trail = [
            value
            for second in seconds
            for value in make_trail_point(
                lat + speed * second, lon, BASE_EPOCH_S + second
            )
        ]
        yield make_report(
            icao, trail, reg=reg, lat=trail[-4], lon=lon, pos_time_ms=int(trail[-2])
        ) | {
            "snapshot_ts": to_utc_datetime(BASE_EPOCH_S + minute * 60),
            "origin": f"{lat} {lon}",
            "trak": 0.0 if speed > 0 else 180.0,
            "spd": abs(speed) * KNOTS_PER_DEGREE_PER_SECOND,
        }


def test_detects_encounters_after_splitting_shared_address_into_tracks(spark):
    minutes = [0, 1, 2, 3, 5, 6, 7, 8]
    rows = [
        *make_northbound_reports("000000", "", 10.0, 20.0, 0.001, minutes),
        *make_northbound_reports("000000", "", 10.661, 20.001, -0.001, minutes),
        *make_northbound_reports("000000", "R1", 10.0, 20.2, 0.001, minutes),
        *make_northbound_reports("000000", "", 10.0, 20.2, 0.001, [4]),
        *make_northbound_reports("000000", "R2", 40.0, 179.99, 0.002, minutes),
        *make_northbound_reports("AA0001", "R3", 40.001, 179.99, 0.002, [1]),
    ]
    records = frame(spark, REPORT_SCHEMA, rows + rows[:3])
    empty_airports = frame(spark, AIRPORT_SCHEMA, [])
    tracked_df = shared.assign_tracks(records, find_conflicting_addresses(records))
    assignments = set(
        values(tracked_df.filter("icao = '000000'"), "origin", "track_id")
    )
    assert (
        len(assignments)
        == len(dict(assignments))
        == len({track_id for _, track_id in assignments})
        == 4
    )
    assert values(tracked_df.filter("icao != '000000'"), "track_id") == [None]

    assert detect(records, empty_airports).count() == 0
    encounter_counts = Counter(
        values(
            shared.detect_shared_address_encounters(tracked_df, empty_airports),
            "origin",
            "origin2",
        )
    )
    assert encounter_counts == {
        ("10.0 20.0", "10.661 20.001"): 1,
        ("40.0 179.99", "40.001 179.99"): 6,
    }


def test_track_split_by_position_outlier_has_no_self_encounter(spark):
    rows = [
        make_report("A", make_trail_point(10.0, 20.0, BASE_EPOCH_S)),
        make_report("A", make_trail_point(10.001, 20.0, BASE_EPOCH_S + 0.5), lat=70.0),
    ]
    records = frame(spark, REPORT_SCHEMA, rows)
    tracked_df = shared.assign_tracks(records, find_conflicting_addresses(records))
    assert len(set(values(tracked_df, "track_id"))) == 2
    assert (
        shared.detect_shared_address_encounters(
            tracked_df, frame(spark, AIRPORT_SCHEMA, [])
        ).count()
        == 0
    )


def test_track_purity_with_masked_registrations(spark, large_dir):
    records = (
        InputTables(spark, large_dir)
        .aircraft_reports()
        .filter("icao = '000000' AND reg != ''")
    )
    masked_df = records.selectExpr("* EXCEPT (reg)", "'' AS reg", "reg AS true_reg")
    reg_counts_by_track = defaultdict(Counter)
    for track_id, reg in values(
        shared.assign_tracks(masked_df, masked_df), "track_id", "true_reg"
    ):
        reg_counts_by_track[track_id][reg] += 1
    total = sum(counts.total() for counts in reg_counts_by_track.values())
    assert (
        sum(max(counts.values()) for counts in reg_counts_by_track.values()) / total
        >= 0.95
    )
    assert total / len(reg_counts_by_track) >= 5


def test_best_links_match_cross_join_baseline(spark, monkeypatch):
    # Synthetic flights with random turns and null or implausible velocities, including at the antimeridian and poles.
    rng, rows = Random(1), []
    for flight_id in range(300):
        lat, lon = rng.choice(
            [(37.0, -122.0), (0.0, 179.9), (-75.0, -180.0), (89.7, 0.0), (-90.0, 10.0)]
        )
        at_s = BASE_EPOCH_S + rng.uniform(0, 300)
        speed = rng.uniform(0, 0.39)
        course = rng.uniform(0, 7)
        for _ in range(6):
            elapsed_s = rng.choice([0.5, 60, 120, 199.9])
            course = course + rng.uniform(-0.5, 0.5)
            vx = speed * math.sin(course)
            vy = speed * math.cos(course)
            at_s = at_s + elapsed_s
            lat = max(-90.0, min(90.0, lat + vy * elapsed_s / 111.2))
            lon = (
                lon
                + vx * elapsed_s / 111.2 / max(math.cos(math.radians(lat)), 0.001)
                + 180
            ) % 360 - 180
            velocity_scale = rng.choice([None, None, 0.7, 1, 1, 1, 1.9, 1e9])
            velocity = (
                (vx * velocity_scale, vy * velocity_scale)
                if velocity_scale
                else (None, None)
            )
            rows.append(
                (
                    len(rows),
                    f"A{flight_id % 100}",
                    rng.choice(["", "", "", "R"]),
                    lat,
                    lon,
                    *velocity,
                    at_s,
                )
            )
    schema = "node long, icao string, reg string, lat double, lon double, vx double, vy double, at_s double"
    observations = frame(spark, schema, rows)
    actual = set(values(shared._find_best_links(observations)))

    pairs = observations.crossJoin(
        observations.toDF(*(f"{name}2" for name in observations.columns))
    ).filter(
        f"icao = icao2 AND abs(at_s - at_s2) <= {shared.MAX_LINK_S} "
        "AND if(reg = reg2, (at_s2, node2) < (at_s, node), reg = '')"
    )
    monkeypatch.setattr(shared, "_candidate_links", lambda _: pairs)
    assert (
        actual == set(values(shared._find_best_links(observations)))
        and len(actual) > 900
    )


def test_motion_is_computed_across_block_boundary(spark):
    positions = [
        (0.0, 0.0, 5000),
        (0.01, 0.0, 5000),
        (0.01, 0.01, 5200),
        (5.0, 0.01, 5200),
    ]
    fixes = frame(
        spark,
        POSITION_FIX_SCHEMA,
        [
            ("A", BLOCK_S + 10 * (step - 2), *position)
            for step, position in enumerate(positions)
        ],
    )
    motion_steps = sorted(
        values(
            motion.compute_motion_steps(fixes),
            "pos_time",
            "round(course)",
            "climb",
            "round(turn)",
        )
    )
    assert motion_steps == [(BLOCK_S - 10, 0, 0, None), (BLOCK_S, 90, 20, 9)]


def test_flags_turns_and_climbs_anomalous_for_aircraft_type(spark):
    def make_flight(icao, lat, lon, ac_type="JET", lon_step=0.0, climb=0):
        for step in range(12):
            manoeuvre_steps = max(0, step - 6)
            yield icao, step * 10, lat + step * 0.01, lon + manoeuvre_steps * lon_step, 9000 + manoeuvre_steps * climb, ac_type

    flights = [make_flight(f"J{n}", 11.0, 21.0 + n / 10) for n in range(30)]
    flights += [
        make_flight(f"G{n}", 13.0, 21.0 + n / 5, "GLIDER", lon_step=0.01)
        for n in range(12)
    ]
    flights += [
        make_flight("TURNS", 11.001, 21.0, lon_step=0.01),
        make_flight("CLIMBS", 11.001, 22.0, climb=600),
    ]
    flights += [make_flight("CIRCLES", 13.001, 21.0, "GLIDER", lon_step=0.01)]
    fixes = frame(
        spark,
        f"{POSITION_FIX_SCHEMA}, ac_type string",
        [fix for track in flights for fix in track],
    )
    scores = manoeuvres.score_encounters(
        fixes, detect_encounters_from_positions(fixes, frame(spark, AIRPORT_SCHEMA, []))
    )
    expected = {"TURNS": "turn", "CLIMBS": "climb"} | dict.fromkeys(
        ["J0", "J10", "G0", "CIRCLES"], "none"
    )
    assert sorted(values(scores, "icao", "manoeuvre")) == sorted(expected.items())


def test_corridors_are_routes_shared_by_many_aircraft(spark):
    def make_flight(icao, start, lat, lon, lat_step, lon_step, alt, descent=0):
        for step in range(40):
            wrapped_lon = (lon + lon_step * step + 180) % 360 - 180
            yield icao, start + step * 10, lat + lat_step * step, wrapped_lon, alt - descent * step

    flights = [
        make_flight(
            f"L{n}", n // 2 * 1000, 10.0 + n / 1e4, 20.02, 0.01, 0, 7000, descent=100
        )
        for n in range(6)
    ]
    flights += [
        make_flight(f"E{n}", n * 1000, -30.03, 179.6, 0, 0.02, 35_000) for n in range(3)
    ]
    flights += [
        make_flight("LONE", start, 50.03, 5.0, 0, 0.02, 35_000)
        for start in (0, 1000, 2000)
    ]
    flights += [
        make_flight(f"SPOT{n}", n * 1000, 60.001, 5.03, 0.001, 0, 5000)
        for n in range(5)
    ]
    flights += [
        make_flight(
            f"X{n}", 9000 + n * 700, 10.0 + n / 30, 19.8, (n % 3 - 1) / 200, 0.01, 6000
        )
        for n in range(4)
    ]
    fixes = frame(
        spark, POSITION_FIX_SCHEMA, [fix for track in flights for fix in track]
    )
    airports = frame(
        spark,
        AIRPORT_SCHEMA,
        [
            make_airport(1, 10.6, 20.02),
            make_airport(2, 9.9, 20.02),
            make_airport(3, -31.0, -179.0),
        ],
    )
    result_df = corridors.find_corridors(
        fixes, detect_encounters_from_positions(fixes, airports), airports
    )
    columns = (
        "kind",
        "aircraft",
        "round(course) % 360",
        "round(abs(centre_lon))",
        "encounter_rate",
        "code",
    )
    assert sorted(values(result_df, *columns)) == [
        ("approach", 6, 0, 20, 1, "X1"),
        ("high_route", 3, 90, 180, 0, "X3"),
    ]

    approach, route = result_df.orderBy("kind").collect()
    assert [tuple(pair) for pair in approach.recurring_pairs] == [
        ("L0", "L1", 39),
        ("L2", "L3", 39),
        ("L4", "L5", 39),
    ]
    assert (approach.pairs, route.pairs, route.recurring_pairs) == (3, 0, [])
    assert len(approach.path) >= 5 and all(
        abs(point.lon - 20.02) < 1e-6 for point in approach.path
    )
    assert all(
        a.lat < b.lat and a.alt > b.alt
        for a, b in zip(approach.path, approach.path[1:])
    )
    assert route.path[0].lon > 179 and route.path[-1].lon < -179


def test_busy_corridor_lists_all_recurring_pairs(spark):
    rows = [
        (
            f"P{pair:02}{side}",
            pair * 1000 + step * 10,
            10.0 + side / 1e4 + step / 100,
            20.02,
            35_000,
        )
        for pair in range(25)
        for side in range(2)
        for step in range(36 + pair % 2)
    ]
    fixes = frame(spark, POSITION_FIX_SCHEMA, rows)
    airports = frame(spark, AIRPORT_SCHEMA, [make_airport(1, 12.0, 20.02)])
    (route,) = corridors.find_corridors(
        fixes, detect_encounters_from_positions(fixes, airports), airports
    ).collect()
    expected = [
        (f"P{pair:02}0", f"P{pair:02}1", 35 + pair % 2)
        for pair in [*range(1, 25, 2), *range(0, 25, 2)]
    ]
    assert (route.pairs, [tuple(pair) for pair in route.recurring_pairs]) == (
        25,
        expected,
    )


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("split_shared_addresses", ("track_id", "pos_time")),
        ("shared_address_encounters", ("icao", "icao2", "pos_time")),
        ("score_unusual_tracks", ("icao_a", "icao_b", "icao", "start_time")),
        ("learn_traffic_corridors", ("corridor_id",)),
    ],
)
def test_keys_are_unique_with_edge_case_rows(spark, awkward_dir, name, key):
    keys = values(PLANS[name](spark, awkward_dir), *key)
    assert keys and len(keys) == len(set(keys))
