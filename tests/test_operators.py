"""Compare generic operators with brute-force results, using small cells, blocks and tasks to exercise boundaries."""

from collections import defaultdict
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from skygap.functions.geo import haversine_km
from skygap.operators import timeline
from skygap.operators.components import (
    connected_components,
    connected_components_with_sizes,
)
from skygap.operators.grid import Axis, build_geo_axes, grid_join
from skygap.operators.lookup import lookup_join
from skygap.operators.nearest import nearest_candidates
from skygap.operators.ranking import rank_by_count, top_per_group
from tests.builders import frame, great_circle_km, values

EVENT_SCHEMA = "key string, pos_time bigint, value bigint"


@pytest.mark.parametrize("cell_reaches", [2, 5])
def test_grid_join_finds_each_pair_once(spark, cell_reaches):
    rng = Random(cell_reaches)
    # A lattice puts many pairs exactly at the search radius and many rows exactly on a cell boundary.
    rows = [
        (n, rng.randrange(2), *(rng.randrange(-12, 12) * 0.005 for _ in "xyz"))
        for n in range(900)
    ]
    points = frame(spark, "id int, key int, x double, y double, z double", rows)
    join_condition = expr("greatest(abs(x - x2), abs(y - y2), abs(z - z2)) <= 0.01D")
    result_df = grid_join(
        points,
        points,
        ["key"],
        [Axis(name, 0.01, cell_reaches) for name in "xyz"],
        join_condition,
    )
    expected = [
        (a[0], b[0])
        for a, b in product(rows, rows)
        if a[1] == b[1] and all(abs(p - q) <= 0.01 for p, q in zip(a[2:], b[2:]))
    ]
    assert sorted(values(result_df, "id", "id2")) == expected


def test_geo_grid_join_matches_across_poles_and_antimeridian(spark):
    rng = Random(3)
    positions = [
        (rng.choice([-1, 1]) * rng.uniform(89.97, 90), rng.uniform(-180, 180))
        for _ in range(150)
    ]
    positions += [
        (rng.uniform(-0.03, 0.03), rng.choice([-1, 1]) * rng.uniform(179.97, 180))
        for _ in range(150)
    ]
    df = frame(
        spark,
        "id int, lat double, lon double",
        [(n, *position) for n, position in enumerate(positions)],
    )
    result_df = grid_join(
        df.filter("id < 200"), df, [], build_geo_axes(1.0), haversine_km() < 1
    )
    expected = [
        (a, b)
        for a in range(200)
        for b in range(300)
        if great_circle_km(*positions[a], *positions[b]) < 1
    ]
    assert sorted(values(result_df, "id", "id2")) == expected


def test_axis_rejects_cell_narrower_than_twice_search_radius():
    with pytest.raises(ValueError, match="two reaches"):
        Axis("x", 1.0, cell_reaches=1)


def test_candidates_include_nearest_site_at_any_distance(spark):
    rng = Random(4)
    sites = [(rng.gauss(40, 3), rng.gauss(-100, 3)) for _ in range(200)] + [
        (0.0, 180.0),
        (-90.0, 0.0),
    ]
    positions = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)] + [
        (0.1, -179.9),
        (90.0, 0.0),
    ]
    candidates = nearest_candidates(
        frame(spark, "lat double, lon double", [*positions, (95.0, 0.0)]),
        frame(
            spark,
            "site_lat double, site_lon double",
            [*sites, (None, 0.0), (90.5, 0.0)],
        ),
    )
    nearest_km = {
        (lat, lon): km
        for lat, lon, km in values(candidates.groupBy("lat", "lon").min("site_km"))
    }
    assert nearest_km.pop((95.0, 0.0)) is None
    assert nearest_km == pytest.approx(
        {
            position: min(great_circle_km(*position, *site) for site in sites)
            for position in positions
        }
    )


def find_connected_components(edges):
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(5)
    edges = [
        *pairwise(range(200)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    result_df = connected_components_with_sizes(
        frame(spark, "src int, dst int", edges + edges[:9])
    )
    assert sorted(values(result_df)) == sorted(
        (node, min(component), len(component))
        for node, component in find_connected_components(edges).items()
    )


def test_long_chain_is_single_component(spark):
    result_df = connected_components_with_sizes(
        spark.range(20_000).selectExpr("id AS src", "id + 1 AS dst")
    )
    assert values(result_df.groupBy("least_node", "nodes").count()) == [
        (0, 20_001, 20_001)
    ]


def test_connected_components_are_computed_per_scope(spark):
    rng = Random(6)
    edges = [
        (rng.randrange(3), f"n{rng.randrange(60)}", f"n{rng.randrange(60)}")
        for _ in range(130)
    ]
    actual = defaultdict(set)
    for scope, node, root in values(
        connected_components(
            frame(spark, "s int, src string, dst string", edges), ["s"]
        )
    ):
        actual[scope, root].add((scope, node))
    expected = find_connected_components(
        ((scope, src), (scope, dst)) for scope, src, dst in edges
    )
    assert set(map(frozenset, actual.values())) == set(expected.values())


def test_top_per_group_returns_ranked_top_rows(spark):
    df = frame(
        spark,
        "key string, n int",
        [("a", 3), ("a", 1), ("a", 2), (None, 5), (None, 4), ("b", 9)],
    )
    result_df = top_per_group(df, ["key"], ["n DESC"], 2, "place")
    assert set(values(result_df)) == {
        ("a", 3, 1),
        ("a", 2, 2),
        (None, 5, 1),
        (None, 4, 2),
        ("b", 9, 1),
    }


def test_tied_counts_share_rank_and_leave_gap(spark):
    ranked_df = rank_by_count(
        frame(spark, "n int", [(7,), (9,), (7,), (1,)]), "n", "place"
    )
    assert sorted(values(ranked_df, "n", "place")) == [(1, 4), (7, 2), (7, 2), (9, 1)]


def test_lookup_join_does_not_match_null_keys(spark):
    df = frame(spark, "k string", [("a",), (None,)])
    lookup_df = frame(spark, "k string, n int", [("a", 1), (None, 2)])
    assert set(values(lookup_join(df, lookup_df, ["k"], "left"))) == {
        ("a", 1),
        (None, None),
    }


@pytest.fixture(scope="module")
def timelines():
    """Return timelines of varying density, covering both negative and positive timestamps."""
    rng = Random(7)
    return {
        key: [
            (key, time, rng.randrange(100))
            for time in sorted(rng.sample(range(-300, 300), count))
        ]
        for key, count in {
            "dense": 400,
            "middling": 90,
            "sparse": 8,
            "single": 1,
        }.items()
    }


@pytest.fixture(scope="module")
def events(spark, timelines):
    return frame(
        spark, EVENT_SCHEMA, [row for rows in timelines.values() for row in rows]
    )


def test_filter_with_previous_looks_back_across_multiple_blocks(events, timelines):
    increasing_df = timeline.filter_with_previous(
        events, ["key"], ["value"], expr("value > previous.value"), block_s=20
    )
    expected = [
        (row[0], row[1], prev[1])
        for rows in timelines.values()
        for prev, row in pairwise(rows)
        if row[2] > prev[2]
    ]
    assert sorted(
        values(increasing_df, "key", "pos_time", "previous.pos_time AS before")
    ) == sorted(expected)


@pytest.mark.parametrize("within_s", [5, 45])
def test_previous_row_within_lookback_is_found_across_blocks(
    events, timelines, within_s
):
    result_df = timeline.with_previous_row(
        events, ["key"], ["value"], within_s, block_s=20
    )
    expected = [
        (row[0], row[1], prev[2] if prev and row[1] - prev[1] <= within_s else None)
        for rows in timelines.values()
        for prev, row in pairwise([None, *rows])
    ]
    assert sorted(values(result_df, "key", "pos_time", "previous.value")) == sorted(
        expected
    )


def test_as_of_join_matches_latest_event_within_tolerance(spark, events, timelines):
    probes = [
        (key, time) for key in [*timelines, "unknown"] for time in range(-310, 320, 3)
    ] * 2
    result_df = timeline.as_of_join(
        frame(spark, "key string, pos_time bigint", probes),
        events,
        ["key"],
        9,
        block_s=20,
    )

    def get_latest_value(key, time):
        return next(
            (
                value
                for _, event_time, value in reversed(timelines.get(key, []))
                if 0 <= time - event_time <= 9
            ),
            None,
        )

    expected = [(*probe, get_latest_value(*probe)) for probe in sorted(probes)]
    assert sorted(values(result_df, "key", "pos_time", "latest.value")) == expected


@pytest.mark.parametrize("gap_s", [1, 6, 45])
def test_sessionize_is_independent_of_block_boundaries(events, timelines, gap_s):
    sessions = []
    for rows in timelines.values():
        for prev, row in pairwise([None, *rows]):
            if prev is None or row[1] - prev[1] > gap_s:
                sessions.append([])
            sessions[-1].append(row)
    expected = [
        (session[0][0], session[0][1], session[-1][1], sum(row[2] for row in session))
        for session in sessions
    ]
    assert sorted(
        values(
            timeline.sessionize(events, ["key"], gap_s, {"value": F.sum}, block_s=20)
        )
    ) == sorted(expected)
